"""Access to a shop's tables by name, backed by storage or by DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galleria import model
from galleria.operators.ordering import get_max_id
from galleria.sources import storage
from galleria.sources.parts import Part, read_parts
from galleria.sources.snapshot import Rows, Snapshot, find_snapshot, publishing

# Once a table has this many parts, the next append compacts all but the first into one.
MOST_PARTS = 32

Table = DataFrame | str | Sequence[Part]


class MissingTable(KeyError):
    """Raised when a job requires a table that the shop doesn't have."""

    def __str__(self) -> str:
        return f"The shop has no table {self.args[0]}"


class Shop(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames. Paths are read lazily with the declared schema.

    ``by_owner`` lists the stored tables that are partitioned by owner, as in an export. Derived
    shops don't inherit it, because the owners of their rows may differ.
    ``counters`` holds the last id issued per table for a shop restored from a dump.
    """

    tenants = property(itemgetter(model.TENANTS))
    lookups = property(itemgetter(model.LOOKUPS))
    labels = property(itemgetter(model.LABELS))
    products = property(itemgetter(model.PRODUCTS))
    articles = property(itemgetter(model.ARTICLES))
    stock = property(itemgetter(model.STOCK))
    customers = property(itemgetter(model.CUSTOMERS))
    addresses = property(itemgetter(model.ADDRESSES))
    orders = property(itemgetter(model.ORDERS))
    positions = property(itemgetter(model.POSITIONS))
    writes = property(itemgetter(model.WRITES))

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Table],
        by_owner: Iterable[str] = (),
        counters: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self.by_owner = frozenset(by_owner)
        self.counters = dict(counters or {})
        self._given = dict(tables)
        self._frames = {
            name: table
            for name, table in tables.items()
            if isinstance(table, DataFrame)
        }
        self.parts = {
            name: [Part(table)] if isinstance(table, str) else list(table)
            for name, table in tables.items()
            if name not in self._frames
        }

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_folders(name)
        return df.drop("owner_id") if name in self.by_owner else df

    def __contains__(self, name: object) -> bool:
        return name in self._given

    def __iter__(self) -> Iterator[str]:
        return iter(self._given)

    def __len__(self) -> int:
        return len(self._given)

    @property
    def dump(self) -> str | DataFrame:
        """The dump lines staged for import alongside the tables, as a path or a DataFrame."""
        dump_parts = self.parts.get(model.DUMP_LINES)
        return dump_parts[0].location if dump_parts else self[model.DUMP_LINES]

    def last_id(self, name: str) -> int:
        """Return the table's id high-water mark, after which new rows are numbered."""
        max_id = get_max_id(self[name])
        return max(max_id, self.counters.get(name, max_id))

    def lookup(self, kind: str) -> DataFrame:
        """Return the lookup rows of one kind: color, size, model or product_type."""
        return self.lookups.filter(F.col("kind") == kind)

    def parents(self, foreign_key: model.ForeignKey) -> DataFrame:
        """Return the parent rows that a foreign key may reference."""
        return (
            self.lookup(foreign_key.kind)
            if foreign_key.kind
            else self[foreign_key.parent]
        )

    def with_folders(self, name: str) -> DataFrame:
        """Return a table, including the ``owner_id`` partition column if partitioned by owner."""
        if name not in self:
            raise MissingTable(name)
        if name not in self._frames:
            self._frames[name] = self._read(
                name, self.parts[name], name in self.by_owner
            )
        return self._frames[name]

    def as_stored(self, name: str) -> DataFrame:
        """Return a table with the schema of its files rather than the declared schema."""
        if name not in self.parts:
            return self[name]
        schema = (
            self.spark.read.parquet(self.parts[name][0].location)
            .drop("owner_id")
            .schema
        )
        return read_parts(
            partial(storage.read_table, self.spark), self.parts[name], schema
        )

    def replace(self, tables: Mapping[str, Table]) -> Shop:
        """Return a new shop with the given tables added or replaced."""
        return Shop(self.spark, {**self._given, **tables}, counters=self.counters)

    def only(self, names: Iterable[str]) -> Shop:
        """Return a new shop with only the named tables, in that order, skipping missing ones."""
        tables = {name: self._given[name] for name in names if name in self}
        return Shop(self.spark, tables, counters=self.counters)

    def publishing(
        self, target: str | None, job: str, *inputs: str | None, **settings: Any
    ) -> AbstractContextManager[Snapshot]:
        """Open an output snapshot for a job that reads this shop and any additional ``inputs``."""
        if target is not None:
            target_prefix = storage.qualify_path(self.spark, str(target)) + "/"
            if any(
                location.startswith(target_prefix)
                for location in filter(None, self._inputs())
            ):
                raise ValueError(
                    f"The outputs of {job} would hide the shop in {target}"
                )
        return publishing(self.spark, target, job, *self._inputs(), *inputs, **settings)

    @contextmanager
    def next_version(
        self, target: str | None, job: str, *inputs: str | None, **settings: Any
    ) -> Iterator[Snapshot]:
        """Like ``publishing``, but for a job that modifies the shop and publishes a full version.

        Stored tables that the job doesn't write are referenced in place, not copied.
        """
        with publishing(
            self.spark, target, job, *self._inputs(), *inputs, **settings
        ) as snapshot:
            snapshot.counters.update(self.counters)
            yield snapshot
            persistent_tables = self.only([*model.SHOP_TABLES, model.HANDLED_WRITES])
            unwritten = [name for name in persistent_tables if name not in snapshot]
            reused_parts = {
                name: self.parts[name] for name in unwritten if name in self.parts
            }
            snapshot.kept.update(reused_parts)
            snapshot.write_all(
                {name: self[name] for name in unwritten if name not in reused_parts}
            )

    def append(self, snapshot: Snapshot, name: str, rows: Rows) -> DataFrame:
        """Append rows to a table in the next version and return the full table.

        Existing parts are referenced in place, so only new rows are written unless compacting.
        """
        parts = self.parts.get(name, [])
        by_owner = name in snapshot.by_owner
        reused_parts = snapshot.kept[name] = (
            parts if len(parts) < MOST_PARTS else parts[:1]
        )

        def build_new_part() -> DataFrame:
            new_df = rows if isinstance(rows, DataFrame) else rows()
            if reused_parts != parts:
                return self._read(name, parts[1:], by_owner).unionByName(new_df)
            return (
                self[name].unionByName(new_df) if name in self and not parts else new_df
            )

        metrics = {"max_id": F.max("id")} if name in self.counters else None
        full_df = snapshot.write(
            name, build_new_part, ["owner_id"] if by_owner else [], metrics
        )
        if metrics:
            max_written_id = snapshot.figures(name)["max_id"] or 0
            snapshot.counters[name] = max(self.counters[name], max_written_id)
        return full_df

    def replace_owner(
        self, snapshot: Snapshot, name: str, owner_id: int, df: DataFrame
    ) -> None:
        """Overwrite an owner's partition of a table with ``df`` in the export's next version."""
        parts = [
            Part(path, sorted({*excluded, owner_id}))
            for path, excluded in self.parts[name]
        ]
        df = df.withColumn("owner_id", F.lit(owner_id).cast("bigint"))
        self.replace({name: parts}).append(snapshot, name, df)

    def _read(self, name: str, parts: Sequence[Part], by_owner: bool) -> DataFrame:
        schema = StructType.fromDDL(model.get_schema_ddl(name))
        if by_owner:
            schema.add("owner_id", "long")
        return read_parts(partial(storage.read_table, self.spark), parts, schema)

    def _inputs(self) -> list[str | None]:
        """Return the locations of the stored tables, plus None for each DataFrame-backed table."""
        locations = [part.location for parts in self.parts.values() for part in parts]
        return [*locations, *(None for name in self if name not in self.parts)]


Source = str | Shop


def read_shop(spark: SparkSession, source: Source) -> Shop:
    """Read a job's target or a folder of ``<table>.parquet`` files; return a Shop unchanged.

    This gives unscoped access to all tenants' rows. Rows of a single-tenant shop, whose tables
    have no tenant_id column, are read as unassigned.
    """
    if isinstance(source, Shop):
        return source
    folder = storage.qualify_path(spark, str(source))
    by_owner, counters = (), None
    if snapshot := find_snapshot(spark, folder):
        discovered = {
            name: snapshot.parts(name) for name in (*snapshot.kept, *snapshot.locations)
        }
        by_owner = snapshot.by_owner
        counters = snapshot.counters
    else:
        files = storage.children(spark, folder, model.TABLE_FILE_GLOB)
        discovered = {
            name.removesuffix(".parquet"): f"{folder}/{name}" for name in files
        }
    tables = {
        name: table for name, table in discovered.items() if name in model.COLUMNS
    }
    if not tables:
        raise FileNotFoundError(
            f"{source} holds neither shop tables nor a published shop"
        )
    return Shop(spark, tables, by_owner, counters)
