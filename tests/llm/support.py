"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key variant row data size digest cell draw copies statistics starts at id".split()
)


def documents(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame with three partitions. Ids default to a sequence from 0."""
    columns = {
        "doc_id": list(ids or range(len(texts))),
        "text": texts,
        "lang": [None] * len(texts),
        "source": sources or ["web"] * len(texts),
        "n_chars": [text and len(text) or 0 for text in texts],
    }
    return spark.createDataFrame(pa.table(columns, DOCUMENTS_SCHEMA)).repartition(3)


def add_conflicting_columns(docs_df):
    return docs_df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def write_tables(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, Path(folder) / f"{name}.parquet")
    return str(folder)


def run_sql(folder, table, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(seed, num_words):
    return " ".join(words(seed, num_words))


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}
