"""Import another shop's dump into an existing multi-tenant shop as a new tenant."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import (
    literal_columns,
    literal_map,
    literal_dataframe,
    aliased_columns,
    union_tables,
    union_all,
)
from galleria.operators.joins import attach
from galleria.operators.ordering import add_row_numbers, add_group_row_numbers
from galleria.plans.dumps.restore import to_lookup_rows
from galleria.plans.writes.policy import append_rows
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.copy_blocks import read_blocks
from galleria.sources.copy_rows import (
    decode_rows,
    refuse_repeated_ids,
    get_rejected_lines,
    materialize_validated_lines,
)
from galleria.sources.dump_layout import CORE_DUMP_TABLES, DUMP_NAMES
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import Snapshot
from galleria.sources.text_lines import Dump, resolve_dump_location

_PARENT_COLUMNS = {
    **{table: fk.column for table, fk in model.OWNER_FOREIGN_KEYS.items()},
    model.PRODUCTS: "label_id",
    model.CUSTOMERS: "current_address_id",
    model.ORDERS: "customer_id",
}
_REMAPPED_FOREIGN_KEYS = tuple(
    fk for fk in model.FOREIGN_KEYS if fk.parent != model.TENANTS
)


def onboard_dump_as_tenant(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dump: Dump | None = None,
    name: str = "Imported shop",
    slug: str | None = None,
) -> DataFrame:
    """Import a dumped shop as a new tenant; return each row's old id, new id and new parent id.

    New ids continue each table's sequence in old id order and are recorded in ``id_map``.
    Foreign keys are remapped; references to rows that were not imported are set to null and
    listed in ``nulled_references``. Colors and sizes map to identical existing lookups, or are
    inserted if there is no match. Rejected lines go to ``quarantine``. The slug defaults to
    ``imported-<id>`` and must be unique across tenants.
    """
    shop = read_shop(spark, source)
    dump = shop.dump if dump is None else dump
    location = resolve_dump_location(spark, dump)
    last_ids = _get_max_ids(shop)
    tenant = last_ids[model.TENANTS] + 1
    slug = f"imported-{tenant}" if slug is None else slug
    if not shop.tenants.filter(F.col("slug") == slug).isEmpty():
        raise ValueError(f"A tenant has the slug {slug} already; pass another")
    new_tenant_df = literal_dataframe(
        spark, [(tenant, name, slug)], "id bigint, name string, slug string"
    )
    settings = {"name": name, "slug": slug}
    with shop.next_version(
        target, "onboard_dump_as_tenant", location, **settings
    ) as snapshot:
        blocks = read_blocks(spark, dump).of(*CORE_DUMP_TABLES)
        checked = refuse_repeated_ids(materialize_validated_lines(blocks))
        run_concurrently(
            spark,
            partial(
                snapshot.write,
                "id_map",
                partial(_build_id_mapping, checked, last_ids),
                ["table_name"],
            ),
            partial(
                snapshot.write,
                "lookup_map",
                partial(_build_lookup_mapping, checked, shop, last_ids),
            ),
            partial(snapshot.write, "quarantine", get_rejected_lines(checked)),
        )
        import_table = partial(_import_table, snapshot, shop, checked, tenant)
        imported_dfs = run_concurrently(
            spark, *(partial(import_table, t) for t in model.PROTECTED_TABLES)
        )
        new_lookups_df = (
            snapshot["lookup_map"].filter("is_new").withColumn("id", F.col("new_id"))
        )
        nulled_refs_df = _get_nulled_references(
            dict(zip(model.PROTECTED_TABLES, imported_dfs))
        )
        run_concurrently(
            spark,
            partial(
                append_rows, snapshot, shop, model.TENANTS, new_tenant_df, snapshot.now
            ),
            partial(append_rows, snapshot, shop, model.LOOKUPS, new_lookups_df),
            partial(snapshot.write, "nulled_references", nulled_refs_df),
        )
    return _build_id_map(snapshot, last_ids).withColumn(
        "tenant_id", F.lit(tenant).cast("bigint")
    )


def _get_max_ids(shop: Shop) -> dict[str, int]:
    max_ids_df = (
        union_tables(shop.only(model.SHOP_TABLES), "id").groupBy("table_name").max("id")
    )
    max_ids = {**dict.fromkeys(model.SHOP_TABLES, 0), **dict(max_ids_df.collect())}
    return {
        table: max(max_id, shop.counters.get(table, max_id))
        for table, max_id in max_ids.items()
    }


def _build_id_mapping(checked: DataFrame, last_ids: dict[str, int]) -> DataFrame:
    id_offsets = {
        DUMP_NAMES[table]: last_ids[table] for table in model.PROTECTED_TABLES
    }
    table_name = F.col("table_name")
    ids_df = checked.filter(table_name.isin(*id_offsets) & F.isnull("reason")).select(
        table_name, "id"
    )
    new_id = literal_map(id_offsets)[table_name] + F.col("place")
    numbered_df = add_group_row_numbers(ids_df, ["table_name"], ["id"], "place")
    return numbered_df.select(table_name, *aliased_columns(old_id="id", new_id=new_id))


def _build_lookup_mapping(
    checked: DataFrame, shop: Shop, last_ids: dict[str, int]
) -> DataFrame:
    join_key = F.struct(*shop.lookups.drop("id").columns)
    existing_df = shop.lookups.groupBy(join_key.alias("content")).agg(
        F.min("id").alias("new_id")
    )
    dumped_df = to_lookup_rows(
        {t: decode_rows(checked, DUMP_NAMES[t]) for t in model.LOOKUP_KINDS}
    )
    joined_df = materialize(
        dumped_df.withColumn("content", join_key)
        .join(existing_df, "content", "left")
        .selectExpr("* EXCEPT (content)", "new_id IS NULL AS is_new")
    )
    new_df = add_row_numbers(
        joined_df.filter("is_new"), ["kind", "id"], "new_id", last_ids[model.LOOKUPS]
    )
    return joined_df.filter("NOT is_new").unionByName(new_df)


def _get_id_mapping(
    snapshot: Snapshot, table: str, kind: str | None = None
) -> DataFrame:
    """Return the mapping from dumped ``id`` to ``new_id`` for a table or a lookup kind."""
    if kind:
        return snapshot["lookup_map"].filter(F.col("kind") == kind)
    mapping_df = snapshot["id_map"].filter(F.col("table_name") == DUMP_NAMES[table])
    return mapping_df.withColumnRenamed("old_id", "id")


def _import_table(
    snapshot: Snapshot, shop: Shop, checked: DataFrame, tenant: int, table: str
) -> DataFrame:
    """Append a table's imported rows and return them with both original and ``new_`` keys."""
    foreign_keys = [fk for fk in _REMAPPED_FOREIGN_KEYS if fk.child == table]
    df = decode_rows(checked, DUMP_NAMES[table])
    df = attach(df, "id", _get_id_mapping(snapshot, table), new_id="new_id")
    for fk in foreign_keys:
        parent_mapping_df = _get_id_mapping(snapshot, fk.parent, fk.kind)
        df = attach(df, fk.column, parent_mapping_df, **{f"new_{fk.column}": "new_id"})
    df = materialize(df)
    remapped_cols = {
        column: F.col(f"new_{column}")
        for column in ["id", *(fk.column for fk in foreign_keys)]
    }
    imported_df = df.withColumns({**remapped_cols, "tenant_id": F.lit(tenant)})
    append_rows(snapshot, shop, table, imported_df)
    return df


def _get_nulled_references(imported_tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        imported_tables[fk.child]
        .filter(f"{fk.column} IS NOT NULL AND new_{fk.column} IS NULL")
        .select(
            *literal_columns(table_name=DUMP_NAMES[fk.child], column_name=fk.column),
            *aliased_columns(old_id="id", new_id="new_id", missing_id=fk.column),
        )
        for fk in _REMAPPED_FOREIGN_KEYS
    )


def _build_id_map(snapshot: Snapshot, last_ids: dict[str, int]) -> DataFrame:
    """Return the id mapping with each row's parent id, read from the written tables."""
    written_df = union_all(
        snapshot[table]
        .filter(F.col("id") > last_ids[table])
        .selectExpr(
            f"'{DUMP_NAMES[table]}' AS table_name",
            "id AS new_id",
            f"bigint({_PARENT_COLUMNS.get(table, 'NULL')}) AS new_parent_id",
        )
        for table in model.PROTECTED_TABLES
    )
    mapping_df = snapshot["id_map"].join(written_df, ["table_name", "new_id"])
    return mapping_df.select("table_name", "old_id", "new_id", "new_parent_id")
