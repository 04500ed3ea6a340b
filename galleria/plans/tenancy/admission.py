"""Tenant onboarding, enforcing the not-null and unique constraints of the tenants table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.joins import splittable
from galleria.operators.ordering import add_row_numbers
from galleria.plans.writes.policy import append_rows
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize

_REQUEST_COLUMNS = ("tenant_key", "name", "slug", "domain_name")


def add_tenants(
    spark: SparkSession,
    source: Source,
    requests: DataFrame | str,
    target: str | None = None,
    order_by: Sequence[str] = ("slug", "name"),
) -> DataFrame:
    """Insert a tenant for each valid request and return the outcome of every request.

    ``requests`` is a DataFrame or a Parquet path with name and slug columns, and optionally
    domain_name and tenant_key. A request is rejected as not_null if its name or slug is null, and
    as key_taken or slug_taken if an existing tenant or an earlier request has the same value.
    ``order_by`` determines request precedence and the order of the new IDs. New tenants are
    active and get a generated key unless one is provided. Extra columns are passed through.
    """
    shop = read_shop(spark, source)
    requests_path = requests if isinstance(requests, str) else None
    requests_df = spark.read.parquet(requests_path) if requests_path else requests
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in _REQUEST_COLUMNS
        if name not in requests_df.columns
    }
    requests_df = requests_df.withColumns(missing_cols)
    with shop.next_version(
        target, "add_tenants", requests_path, order_by=list(order_by)
    ) as snapshot:
        validated_df = snapshot.write(
            "outcomes", lambda: _validate_tenant_requests(shop, requests_df, order_by)
        )

        def assign_tenant_ids() -> DataFrame:
            accepted_df = validated_df.filter("outcome = 'added'").withColumn(
                "active", F.lit(True)
            )
            accepted_df = add_row_numbers(
                accepted_df, ["turn"], "tenant_id", shop.last_id(model.TENANTS)
            )
            return accepted_df.withColumn(
                "tenant_key", F.coalesce("tenant_key", F.expr("uuid()"))
            )

        added_df, rejected_df = snapshot.write_all(
            {
                "added_tenants": assign_tenant_ids,
                "refused_requests": validated_df.filter("outcome != 'added'"),
            }
        ).values()
        new_tenants_df = added_df.selectExpr("tenant_id AS id", *_REQUEST_COLUMNS)
        append_rows(snapshot, shop, model.TENANTS, new_tenants_df, snapshot.now)
    passthrough_cols = [
        name for name in requests_df.columns if name not in _REQUEST_COLUMNS
    ]
    outcomes_df = added_df.unionByName(
        rejected_df.drop(*_REQUEST_COLUMNS), allowMissingColumns=True
    )
    return outcomes_df.select(
        *passthrough_cols, "outcome", "tenant_id", *_REQUEST_COLUMNS, "active"
    )


def _validate_tenant_requests(
    shop: Shop, requests_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based sequence number (``turn``) and a validation ``outcome`` to each request.

    Existing tenants use sequence number 0, so they take precedence in uniqueness checks.
    """
    validated_df = add_row_numbers(requests_df, order_by, "turn")
    validated_df = validated_df.selectExpr(
        "*", "if(name IS NULL OR slug IS NULL, 'not_null', 'added') outcome"
    )
    for unique_col, reject_reason in (
        ("tenant_key", "key_taken"),
        ("slug", "slug_taken"),
    ):
        values_df = validated_df.filter("outcome = 'added'").select(unique_col, "turn")
        values_df = values_df.union(shop.tenants.selectExpr(unique_col, "0L"))
        first_seen_df = splittable(
            values_df.groupBy(unique_col).agg(F.min("turn").alias("holder"))
        )
        outcome = F.expr(
            f"if(outcome = 'added' AND holder < turn, '{reject_reason}', outcome)"
        )
        validated_df = validated_df.join(first_seen_df, unique_col, "left").withColumn(
            "outcome", outcome
        )
        validated_df = materialize(validated_df.drop("holder"))
    return validated_df
