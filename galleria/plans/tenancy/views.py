"""Temporary views that scope SQL queries to the current tenant."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from galleria import model
from galleria.operators.frames import literal_columns, union_all
from galleria.plans.tenancy import scoping
from galleria.shop import Shop, Source, read_shop
from galleria.sources.dump_layout import DUMP_TABLES, get_source_column_name

_VARIABLE_DECLARATIONS = (
    "DECLARE OR REPLACE VARIABLE tenant_setting STRING",
    "DECLARE OR REPLACE VARIABLE tenant_scoping BOOLEAN DEFAULT true",
    """CREATE OR REPLACE TEMPORARY FUNCTION get_current_tenant() RETURNS BIGINT
       RETURN try_cast(session.tenant_setting AS BIGINT)""",
)

_VISIBLE_TOTALS_SQL = """
SELECT get_current_tenant() AS current_tenant,
       count_if(part = 'stock') AS stock_rows,
       nvl(sum(units), 0) AS stock_units,
       count_if(part = 'position') AS position_rows,
       CAST(nvl(sum(price), 0) AS DECIMAL(29, 2)) AS revenue,
       count_if(part = 'address') AS address_rows
FROM (SELECT 'stock' AS part, stock_count AS units, NULL AS price FROM shop_stock
      UNION ALL SELECT 'position', NULL, price FROM shop_order_positions
      UNION ALL SELECT 'address', NULL, NULL FROM shop_addresses)
"""

_open_sessions: dict[SparkSession, TenantSession] = {}


class TenantSession:
    """Registers a shop's tables as temporary views filtered by the session's current tenant.

    In SQL, switch tenants with ``SET VAR tenant_setting = '2'`` and read the current one with
    ``get_current_tenant()``. A query is bound to the tenant that was current at submission.
    A Spark session has one current tenant, so read the shop in a separate ``spark.newSession()``
    for each concurrent user. Closing a nested TenantSession restores the outer views and tenant.

    With ``database_names``, the views are also registered under the database dump's names, such
    as ``customer`` with ``firstname``, for compatibility with SQL written for that database.
    """

    def __init__(
        self,
        shop: Shop,
        tables: Iterable[str] = model.SHOP_TABLES,
        database_names: bool = False,
    ):
        self.spark = shop.spark
        self._shop = shop
        self._tables = [table for table in tables if table in shop]
        self._aliases = (
            _build_database_view_queries(self._tables) if database_names else {}
        )
        self._outer = _open_sessions.get(self.spark)
        if self._outer:
            self._outer_state = self.sql(
                "SELECT tenant_setting, tenant_scoping"
            ).first()
        self._declare()

    def _declare(self) -> None:
        for statement in _VARIABLE_DECLARATIONS:
            self.sql(statement)
        policy = scoping.policy_sql("get_current_tenant()")
        for table in self._tables:
            if table in model.SHARED_TABLES:
                self._shop[table].createOrReplaceTempView(table)
                continue
            scoping.with_owner(self._shop, table).createOrReplaceTempView(
                f"unscoped_{table}"
            )
            self.sql(f"""CREATE OR REPLACE TEMPORARY VIEW {table} AS
                    SELECT * EXCEPT (owner_id) FROM unscoped_{table}
                    WHERE {policy} OR NOT session.tenant_scoping""")
        for name, query in self._aliases.items():
            self.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
        _open_sessions[self.spark] = self

    def sql(self, text: str, **params: object) -> DataFrame:
        """Run SQL with optional named parameters (``:name``)."""
        return self.spark.sql(text, args=params or None)

    def set_tenant(self, tenant: int | str) -> None:
        """Set the current tenant, registered or not. A non-numeric string selects no tenant."""
        self.sql("SET VAR tenant_setting = :setting", setting=str(tenant))

    def clear_tenant(self) -> None:
        """Clear the current tenant, so the protected views return no rows."""
        self.set_tenant("")

    @property
    def current_tenant(self) -> int | None:
        """The tenant that queries are currently scoped to."""
        return self.sql("SELECT get_current_tenant()").first()[0]

    @contextmanager
    def all_tenants(self) -> Iterator[None]:
        """Disable tenant scoping for queries submitted inside the block."""
        self.sql("SET VAR tenant_scoping = false")
        try:
            yield
        finally:
            self.sql("SET VAR tenant_scoping = true")

    def visible_shop(self) -> Shop:
        """Return the currently scoped views as a Shop, for the DataFrame API or as a job source."""
        return Shop(
            self.spark, {table: self.spark.table(table) for table in self._tables}
        )

    def close(self) -> None:
        """Drop the views. Queries that were already submitted remain valid."""
        for table in self._tables:
            self.spark.catalog.dropTempView(table)
            self.spark.catalog.dropTempView(f"unscoped_{table}")
        for name in self._aliases:
            self.spark.catalog.dropTempView(name)
        _open_sessions.pop(self.spark, None)
        if self._outer:
            self._outer._declare()
            restore_sql = "SET VAR tenant_setting = :tenant_setting, tenant_scoping = :tenant_scoping"
            self.sql(restore_sql, **self._outer_state.asDict())

    def __enter__(self) -> TenantSession:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


def _build_database_view_queries(view_names: Sequence[str]) -> dict[str, str]:
    """Build queries that alias the given views to the database dump's table and column names."""
    views = {}
    for name, table in DUMP_TABLES.items():
        kind = model.LOOKUP_KINDS.get(table)
        if (model.LOOKUPS if kind else table) in view_names:
            from_clause = f"{model.LOOKUPS} WHERE kind = '{kind}'" if kind else table
            columns = (
                f"{col} AS `{get_source_column_name(table, col)}`"
                for col in model.COLUMNS[table]
            )
            views[name] = f"SELECT {', '.join(columns)} FROM {from_clause}"
    return views


def tenant_sql(
    spark: SparkSession, source: Source, query: str, tenant: int | None = None
) -> DataFrame:
    """Run a SQL query against the shop's tables, scoped to one tenant.

    The query may use the shop's names or the database dump's names without a schema qualifier.
    """
    with TenantSession(read_shop(spark, source), database_names=True) as session:
        if tenant is not None:
            session.set_tenant(tenant)
        return session.sql(query)


def tenant_sql_views(
    spark: SparkSession,
    source: Source,
    settings: Sequence[str] = ("1", "2", "3", "", "abc"),
    sql: str = _VISIBLE_TOTALS_SQL,
) -> DataFrame:
    """Run a query with no tenant set, then once per tenant setting, numbering the runs.

    The default query aggregates the visible stock, order lines and addresses.
    """
    with TenantSession(read_shop(spark, source)) as session:
        results = [session.sql(sql)]
        for setting in settings:
            session.set_tenant(setting)
            results.append(session.sql(sql))
    return union_all(
        df.select(*literal_columns(run_no=n), "*") for n, df in enumerate(results, 1)
    )
