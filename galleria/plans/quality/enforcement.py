"""Enforcement of foreign key and domain constraints by quarantining invalid rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import union_tables, union_all
from galleria.operators.graphs import distance_to_marked_nodes
from galleria.operators.joins import attach
from galleria.plans.quality.constraints import check_domains, check_foreign_keys
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize


def enforce_constraints(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the largest valid subset of the shop and return the rejected rows.

    A row is rejected for an invalid value (domain), a foreign key with no parent row (dangling),
    or a foreign key to a rejected row (dependent). ``depth`` is the number of foreign key hops to
    a domain or dangling violation. Rejected rows are written in full to ``quarantine_<table>``;
    no values are modified.
    """
    shop = read_shop(spark, source)
    with shop.next_version(target, "enforce_constraints") as snapshot:
        rejected = snapshot.write(
            "rejected_rows", partial(_find_rejected_rows, shop), ["table_name"]
        )
        outputs = {}
        for table in model.PROTECTED_TABLES:
            outputs[table] = shop[table].join(
                _filter_by_table(rejected, table), "id", "left_anti"
            )
            outputs[f"quarantine_{table}"] = shop[table].join(
                _filter_by_table(rejected, table), "id"
            )
        snapshot.require_empty(
            "findings", _find_violating_rows(shop.replace(snapshot.write_all(outputs)))
        )
    return rejected


def _find_violating_rows(shop: Shop) -> DataFrame:
    domain_violations = check_domains(shop.spark, shop.only(model.PROTECTED_TABLES))
    violations = domain_violations.selectExpr(
        "table_name", "id", "true AS is_undeclared"
    ).union(
        check_foreign_keys(shop.spark, shop).selectExpr("table_name", "id", "false")
    )
    reason = F.expr("if(any(is_undeclared), 'domain', 'dangling') AS reason")
    return violations.groupBy("table_name", "id").agg(reason)


def _find_rejected_rows(shop: Shop) -> DataFrame:
    """Cascade rejections from parent to child tables in a single pass.

    Only customers and addresses reference each other, so only they need a graph traversal.
    """
    violations = materialize(_find_violating_rows(shop), partition_by=["table_name"])
    rejected = {
        table: _filter_by_table(violations, table).selectExpr("id", "0 AS depth")
        for table in model.PROTECTED_TABLES
    }

    def cascade_rejections(*tables: str) -> None:
        for table in tables:
            paths = [
                attach(
                    shop[table],
                    key.column,
                    rejected[key.parent],
                    "inner",
                    above="depth",
                )
                for key in model.PROTECTED_FOREIGN_KEYS
                if key.child == table
            ]
            paths = [
                rejected[table],
                *(df.selectExpr("id", "above + 1 AS depth") for df in paths),
            ]
            min_depths = (
                union_all(paths).groupBy("id").agg(F.min("depth").alias("depth"))
            )
            if table == model.CUSTOMERS:
                edges = attach(
                    shop[table], "current_address_id", shop.addresses, to="customer_id"
                )
                min_depths = distance_to_marked_nodes(
                    min_depths, edges.selectExpr("id", "to AS next_id"), 2
                )
            rejected[table] = materialize(min_depths)

    run_concurrently(
        shop.spark,
        partial(cascade_rejections, model.PRODUCTS, model.ARTICLES, model.STOCK),
        partial(cascade_rejections, model.CUSTOMERS, model.ADDRESSES, model.ORDERS),
    )
    cascade_rejections(model.POSITIONS)
    rows = union_tables(rejected, "id", "depth").join(
        violations, ["table_name", "id"], "left"
    )
    return rows.selectExpr(
        "table_name", "id", "nvl(reason, 'dependent') AS reason", "depth"
    )


def _filter_by_table(df: DataFrame, table: str) -> DataFrame:
    return df.filter(F.col("table_name") == table).drop("table_name")
