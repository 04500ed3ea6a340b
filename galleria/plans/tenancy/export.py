"""Columnar export partitioned by owning tenant, enabling partition pruning on the owner."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import aliased_columns, union_tables
from galleria.plans.tenancy.scoping import with_owner
from galleria.session import run_concurrently
from galleria.shop import Source, read_shop
from galleria.sources.snapshot import CheckFailed


def export_tenant_folders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Export each protected table partitioned by owner, and return stats on the written partitions.

    Rows with a null owner get their own partition. The export is published only if every table's
    written row count matches its source. It can be read like any other shop source, but a
    tenant's queries scan only that tenant's partitions and need no joins to resolve owners.

    Each task writes one file per owner in its input. With thousands of tenants, set ``compact``
    to trade an extra shuffle for fewer, larger files; large tenants are still split across tasks.
    """
    shop = read_shop(spark, source)
    protected_tables = shop.only(model.PROTECTED_TABLES)
    tables_with_owner = {table: with_owner(shop, table) for table in protected_tables}
    if compact:
        tables_with_owner = {
            table: df.hint("rebalance", "owner_id")
            for table, df in tables_with_owner.items()
        }
    with shop.publishing(target, "export_tenant_folders") as snapshot:
        snapshot.by_owner.update(tables_with_owner)
        written_tables, _, source_counts = run_concurrently(
            spark,
            partial(snapshot.write_all, tables_with_owner, partition_by=["owner_id"]),
            partial(snapshot.write_all, shop.only(model.SHARED_TABLES)),
            union_tables(protected_tables).groupBy("table_name").count().collect,
        )
        partition_stats_df = snapshot.write(
            "folders",
            union_tables(written_tables, "owner_id", "id")
            .groupBy("table_name", "owner_id")
            .agg(
                *aliased_columns(
                    row_count=F.count("*"), min_id=F.min("id"), max_id=F.max("id")
                )
            ),
        )
        written_counts = (
            partition_stats_df.groupBy("table_name").sum("row_count").collect()
        )
        if dict(written_counts) != dict(source_counts):
            raise CheckFailed(
                f"Exported {dict(written_counts)} rows of {dict(source_counts)}"
            )
    return partition_stats_df
