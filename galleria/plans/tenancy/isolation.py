"""Tenant isolation checks, and audits of unowned rows and cross-tenant references."""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import (
    literal_columns,
    aliased_columns,
    union_tables,
    union_all,
)
from galleria.operators.joins import attach, splittable
from galleria.plans.tenancy.scoping import scope_shop, is_visible_to, with_owner
from galleria.plans.tenancy.views import TenantSession
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import CheckFailed

_ROW_COUNTS = {
    model.LABELS: "n_labels",
    model.PRODUCTS: "n_products",
    model.ARTICLES: "n_articles",
    model.STOCK: "n_stock",
    model.CUSTOMERS: "n_customers",
    model.ADDRESSES: "n_addresses",
    model.ORDERS: "n_orders",
    model.POSITIONS: "n_positions",
}
_SIGHTING = ("table_name", "owner_id", "article_owner", "carried")
_IS_FOREIGN = "(carried = viewer) IS NOT TRUE"
_SET_SESSION = "set"


def isolation_test_suite(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the rows visible to each tenant and to unset and cleared sessions; fail on any leak.

    Rows are aggregated in one pass by owner and stored tenant_id. The tenant policy then filters
    these counts for each context. A visible product whose tenant_id differs from the viewer's is
    a leak. Each session's product count is also cross-checked against the SQL views.
    Publishes ``visible_rows`` and ``verdicts``, then raises CheckFailed if any check failed.
    """
    shop = read_shop(spark, source)
    failed_checks_agg = F.collect_list(
        F.when(F.col("verdict") == "fail", F.col("check_name"))
    )
    with shop.publishing(target, "isolation_test_suite") as snapshot:
        owner_counts, session_counts, shared_parents = run_concurrently(
            spark,
            lambda: materialize(_count_per_owner(shop)),
            lambda: materialize(_count_in_sessions(shop)),
            lambda: materialize(_find_multi_owner_parents(shop)),
        )
        viewers = shop.tenants.selectExpr("string(id) AS context", "id AS viewer")
        viewers = viewers.unionByName(session_counts.drop("in_views"))
        visible = materialize(
            viewers.join(owner_counts, is_visible_to("viewer"), "left")
        )
        run_checks = partial(
            _evaluate_isolation_checks, visible, session_counts, shared_parents
        )
        run_concurrently(
            spark,
            partial(
                snapshot.write, "visible_rows", partial(_count_per_context, visible)
            ),
            partial(
                snapshot.write,
                "verdicts",
                run_checks,
                figures={"failed": failed_checks_agg},
            ),
        )
    if failed_checks := snapshot.figures("verdicts")["failed"]:
        raise CheckFailed(
            f"Tenant isolation is broken: {', '.join(sorted(failed_checks))}"
        )
    return snapshot["visible_rows"]


def _count_per_owner(shop: Shop) -> DataFrame:
    """Count rows per table and owner.

    Products are also grouped by their stored tenant_id, and order lines by their article's owner
    and whether its stored tenant_id matches the line's owner.
    """
    owned = {table: with_owner(shop, table) for table in model.PROTECTED_TABLES}
    article_cols = {"article_owner": "owner_id", "carried": "tenant_id"}
    lines = attach(
        owned[model.POSITIONS], "article_id", owned[model.ARTICLES], **article_cols
    )
    extra_keys = {
        model.PRODUCTS: ("NULL", "tenant_id"),
        model.POSITIONS: ("article_owner", "if(carried = owner_id, carried, NULL)"),
    }
    projections = (
        df.selectExpr(
            f"'{table}'", "owner_id", *extra_keys.get(table, ("NULL", "NULL"))
        )
        for table, df in {**owned, model.POSITIONS: lines}.items()
    )
    return (
        union_all(df.toDF(*_SIGHTING) for df in projections).groupBy(*_SIGHTING).count()
    )


def _count_in_sessions(shop: Shop) -> DataFrame:
    """Return the current tenant and visible product count for an unset, set and cleared session."""
    tenant = shop.tenants.agg(F.min("id")).first()[0]
    query = f"""SELECT :context AS context, get_current_tenant() AS viewer, in_views
                FROM (SELECT count(*) AS in_views FROM {model.PRODUCTS})"""
    with TenantSession(shop, [model.PRODUCTS]) as session:
        counts = [session.sql(query, context="unset")]
        session.set_tenant(1 if tenant is None else tenant)
        counts.append(session.sql(query, context=_SET_SESSION))
        session.clear_tenant()
        counts.append(session.sql(query, context="cleared"))
    return union_all(counts)


def _count_rows_where(table: str, *conditions: Column) -> Column:
    predicate = reduce(and_, conditions, F.col("table_name") == table)
    return F.sum(F.when(predicate, F.col("count")).otherwise(0))


def _count_per_context(seen: DataFrame) -> DataFrame:
    article_visible = is_visible_to("viewer", "article_owner")
    is_consistent = F.expr("carried = owner_id")
    measures = aliased_columns(
        **{name: _count_rows_where(table) for table, name in _ROW_COUNTS.items()},
        joined_positions=_count_rows_where(model.POSITIONS, article_visible),
        consistent_positions=_count_rows_where(
            model.POSITIONS, article_visible, is_consistent
        ),
        leaked_products=_count_rows_where(model.PRODUCTS, F.expr(_IS_FOREIGN)),
    )
    return (
        seen.filter(F.col("context") != _SET_SESSION).groupBy("context").agg(*measures)
    )


def _evaluate_isolation_checks(
    seen: DataFrame, sessions: DataFrame, shared_parents: DataFrame
) -> DataFrame:
    def build_check(
        name: str, df: DataFrame, violations_expr: str = "sum(count)"
    ) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS check_name", f"nvl({violations_expr}, 0) AS violations"
        )

    products = seen.filter(F.col("table_name") == model.PRODUCTS)
    policy_counts = seen.groupBy("context").agg(
        _count_rows_where(model.PRODUCTS).alias("by_policy")
    )
    visible_groups = seen.filter(f"count > 0 AND context != '{_SET_SESSION}'").groupBy(
        *_SIGHTING, "count"
    )
    checks = [
        build_check("unset_session_sees_nothing", seen.filter("context = 'unset'")),
        build_check("cleared_session_sees_nothing", seen.filter("context = 'cleared'")),
        build_check("no_foreign_products", products.filter(_IS_FOREIGN)),
        build_check(
            "no_row_has_two_viewers",
            visible_groups.agg(F.count("*").alias("n")).filter("n > 1"),
        ),
        build_check("no_row_has_two_owners", shared_parents, "count(*)"),
        build_check(
            "views_agree",
            sessions.join(policy_counts, "context"),
            "sum(abs(in_views - by_policy))",
        ),
    ]
    return union_all(checks).selectExpr(
        "*", "if(violations = 0, 'pass', 'fail') AS verdict"
    )


def _find_multi_owner_parents(shop: Shop) -> DataFrame:
    """Find parent ids with multiple owners, the only way a row can be visible to two tenants."""
    parents = union_all(
        with_owner(shop, fk.parent).select(
            *literal_columns(table_name=fk.parent), "id", "owner_id"
        )
        for fk in model.OWNER_FOREIGN_KEYS.values()
    )
    has_multiple_owners = (F.min("owner_id") != F.max("owner_id")).alias("differ")
    return parents.groupBy("table_name", "id").agg(has_multiple_owners).filter("differ")


def visible_counts(
    spark: SparkSession, source: Source, tenant: int | None = 1
) -> DataFrame:
    """Count the rows visible to a tenant in each protected table; all 0 if ``tenant`` is None."""
    scoped_shop = scope_shop(read_shop(spark, source), tenant)
    return union_all(
        scoped_shop[table].select(
            *literal_columns(table_name=table), F.count("*").alias("row_count")
        )
        for table in model.PROTECTED_TABLES
    )


def scoped_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Count each tenant's visible order lines and those whose article has a matching tenant_id.

    Scoping filters out lines that reference another tenant's article, so this only detects stale
    tenant_id values on articles. The consistency audit reads unscoped tables and finds those lines.
    """
    shop = read_shop(spark, source)
    lines = with_owner(shop, model.POSITIONS).selectExpr(
        "article_id", "owner_id AS tenant_id"
    )
    articles = with_owner(shop, model.ARTICLES)
    lines = attach(
        lines, "article_id", articles, owner_id="owner_id", carried="tenant_id"
    )
    counts = (
        lines.filter(is_visible_to("tenant_id"))
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("visible_positions"),
            F.expr("count_if(carried = tenant_id) AS consistent_positions"),
        )
    )
    return (
        shop.tenants.select(*aliased_columns(tenant_id="id"))
        .join(counts, "tenant_id", "left")
        .fillna(0)
    )


def isolation_probe(spark: SparkSession, source: Source) -> DataFrame:
    """Count the products and articles visible to each registered tenant, by stored tenant_id.

    A mismatched tenant_id indicates a leak for a product, or a stale value for an article.
    """
    shop = read_shop(spark, source)
    owned = {
        table: with_owner(shop, table) for table in (model.PRODUCTS, model.ARTICLES)
    }
    rows = union_tables(
        owned, "owner_id", *aliased_columns(carried_tenant_id="tenant_id")
    )
    viewers = shop.tenants.select(*aliased_columns(tenant_id="id"))
    visible = viewers.join(
        splittable(rows.groupBy(*rows.columns).count()), is_visible_to("tenant_id")
    )
    per_viewer = visible.groupBy("tenant_id", "table_name", "carried_tenant_id")
    return per_viewer.agg(F.sum("count").alias("row_count"))


def unowned_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the protected rows that are not visible to any registered tenant, with the reason.

    The reason is null_parent, missing_parent, unassigned or unknown_tenant.
    """
    shop = read_shop(spark, source)
    return union_all(
        _add_ownership_reason(shop, table)
        .filter("reason != 'owned'")
        .select(*literal_columns(table_name=table), "id", "reason")
        for table in model.PROTECTED_TABLES
    )


def _add_ownership_reason(shop: Shop, table: str) -> DataFrame:
    def resolve_reason(
        key: str, parents: DataFrame, if_matched: Column, if_null: str, if_missing: str
    ):
        joined = attach(shop[table].select("id", key), key, parents, found=if_matched)
        reason = f"if({key} IS NULL, '{if_null}', nvl(found, '{if_missing}'))"
        return joined.selectExpr("id", f"{reason} AS reason")

    if fk := model.OWNER_FOREIGN_KEYS.get(table):
        parents = _add_ownership_reason(shop, fk.parent)
        return resolve_reason(
            fk.column, parents, F.col("reason"), "null_parent", "missing_parent"
        )
    return resolve_reason(
        "tenant_id", shop.tenants, F.lit("owned"), "unassigned", "unknown_tenant"
    )


def cross_tenant_references(spark: SparkSession, source: Source) -> DataFrame:
    """Return the foreign key references whose child and parent rows belong to different tenants."""
    shop = read_shop(spark, source)
    owned = {
        table: with_owner(shop, table)
        for table in model.PROTECTED_TABLES
        if table in shop
    }
    return union_all(
        attach(
            owned[fk.child],
            fk.column,
            owned[fk.parent],
            "inner",
            target_owner_id="owner_id",
        )
        .filter("owner_id != target_owner_id")
        .select(
            *literal_columns(table_name=fk.child, column_name=fk.column),
            "id",
            "owner_id",
            *aliased_columns(target_id=fk.column),
            "target_owner_id",
        )
        for fk in model.PROTECTED_FOREIGN_KEYS
        if fk not in model.OWNER_FOREIGN_KEYS.values()
    )
