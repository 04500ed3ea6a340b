"""Demo of tenant switching and tenant-scoped reports in a single session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galleria import model
from galleria.operators.frames import union_all
from galleria.plans.reports import tenants as reports
from galleria.plans.tenancy.views import TenantSession
from galleria.shop import Source, read_shop

_TABLES = (model.TENANTS, model.LABELS, model.PRODUCTS, model.CUSTOMERS, model.ORDERS)

# Maps each section to the SQL expressions for its row_id and figure output columns.
_SECTION_COLUMNS = {
    "tenants": ("id", "NULL"),
    "customers": ("id", "NULL"),
    "orders": ("id", "NULL"),
    "products": ("id", "NULL"),
    "revenue": ("tenant_id", "total_revenue"),
    "customer_count": ("NULL", "row_count"),
    "order_count": ("NULL", "row_count"),
}


def tenant_demo_session(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List the tenants, run reports as tenants 1 to 3, and report revenue for all tenants.

    Every report reads the session's views, and only the revenue report disables tenant scoping.
    Each section is published in full. The result has one summary row per report row, tagged with
    the session's tenant.
    """
    shop = read_shop(spark, source)
    with TenantSession(shop, _TABLES) as session:
        sections = _build_demo_sections(session)
    with shop.publishing(target, "tenant_demo_session") as snapshot:
        written_tables = snapshot.write_all(
            {name: union_all(dfs) for name, dfs in sections.items()}
        )
    return union_all(
        written_tables[section].selectExpr(
            f"'{section}' AS section",
            "session_tenant_id AS tenant_id",
            "place",
            f"bigint({row_id_expr}) AS row_id",
            f"CAST({metric_expr} AS {model.MONEY_SUM_TYPE}) AS figure",
        )
        for section, (row_id_expr, metric_expr) in _SECTION_COLUMNS.items()
    )


def _build_demo_sections(session: TenantSession) -> dict[str, list[DataFrame]]:
    """Build each section's reports, tagging each with the tenant active when it was built."""
    sections: dict[str, list[DataFrame]] = {section: [] for section in _SECTION_COLUMNS}

    def add_report(section: str, report_df: DataFrame) -> None:
        sections[section].append(
            report_df.selectExpr("*", "get_current_tenant() session_tenant_id")
        )

    def count_rows(table: str) -> DataFrame:
        return session.sql(f"SELECT 1 AS place, count(*) AS row_count FROM {table}")

    add_report("tenants", reports.list_tenants(session.visible_shop()))

    session.set_tenant(1)
    tenant_1_shop = session.visible_shop()
    add_report("customers", reports.list_customers(tenant_1_shop))
    add_report("orders", reports.list_recent_orders(tenant_1_shop))
    add_report("products", reports.list_products(tenant_1_shop))

    session.set_tenant(2)
    tenant_2_shop = session.visible_shop()
    add_report("customers", reports.list_customers(tenant_2_shop))
    add_report("orders", reports.list_recent_orders(tenant_2_shop))

    session.set_tenant(3)
    with session.all_tenants():
        add_report(
            "revenue", reports.revenue_by_tenant(session.spark, session.visible_shop())
        )

    session.set_tenant(1)
    add_report("customer_count", count_rows(model.CUSTOMERS))
    add_report("order_count", count_rows(model.ORDERS))
    return sections
