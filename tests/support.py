"""Test helpers for writing small shop datasets and comparing results with DuckDB."""

import inspect
import math
from collections import Counter
from datetime import datetime, timezone
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from galleria import model

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    model.MONEY_TYPE: pa.decimal128(19, 2),
    model.RATE_TYPE: pa.decimal128(9, 4),
    model.RANGE_TYPE: pa.struct([("lower", pa.int32()), ("upper", pa.int32())]),
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def build_arrow_table(table, rows):
    """Build an Arrow table from dicts using the table's declared schema; omitted columns are null."""
    columns = model.COLUMNS[table]
    assert all(set(row) <= set(columns) for row in rows)
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_shop(folder, **tables):
    """Write shop tables, named without the ``shop_`` prefix, as Parquet; omitted tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table in (*model.SHOP_TABLES, model.WRITES, model.DUMP_LINES):
        rows = tables.pop(table.removeprefix("shop_"), [])
        pq.write_table(build_arrow_table(table, rows), f"{folder}/{table}.parquet")
    assert not tables
    return str(folder)


def make_records(columns, *rows):
    """Build dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def tenants(*ids):
    return make_records(
        "id tenant_key name slug", *((n, f"k{n}", f"Shop {n}", f"s{n}") for n in ids)
    )


def make_dump_lines(files):
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_files(folder, files):
    """Write text files from a mapping of relative paths to lists of lines."""
    for name, lines in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder)


def get_file_mtimes(location):
    """Return the modification time of every file under a local directory, keyed by path."""
    paths = Path(str(location).removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def stored(folder, table):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_rows_by_id(folder, table):
    return {row["id"]: row for row in stored(folder, table)}


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, columns=None):
    """Collect the space-separated ``columns`` (default: all) as sorted tuples, nulls first."""
    rows = (
        tuple(row.values())
        for row in collect_dicts(df.select(*(columns or "*").split()))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(folder, sql):
    """Run a DuckDB query over the shop tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("shop_*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows):
    """Convert dicts to a multiset of rows, rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, dict):
            return tuple(map(normalize, value.values()))
        if isinstance(value, float) and math.isfinite(value):
            return float(f"{value:.10g}")
        return value

    return Counter(map(normalize, rows))


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows."""

    def get_schema(table):
        return [
            (field.name, str(field.type).split(", tz=")[0]) for field in table.schema
        ]

    assert get_schema(actual) == get_schema(
        expected
    ), f"{get_schema(actual)} != {get_schema(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_matches_sql(df, folder, sql):
    assert_same_table(df.toArrow(), run_sql(folder, sql))


def assert_frequencies(values, probabilities):
    """Assert that only expected values occur, each within five standard deviations of its expected count."""
    counts = Counter(values)
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - probability)) + 3
        ), value


def empirical_distribution(values):
    values = list(values)
    return {value: count / len(values) for value, count in Counter(values).items()}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def requires_only_source(job):
    extra_parameters = list(inspect.signature(job).parameters.values())[2:]
    return all(
        parameter.default is not parameter.empty for parameter in extra_parameters
    )


def get_reference_sql(job):
    """Return the DuckDB query named after a job from its sibling ``sql`` module, or None."""
    module_name = job.__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
