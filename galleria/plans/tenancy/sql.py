"""DuckDB SQL equivalents of the tenancy jobs, using their default arguments."""

from galleria.model import FOREIGN_KEYS, PROTECTED_TABLES

# Resolves each protected row's owner; `broken` flags a null foreign key or a missing parent row.
OWNERS_CTE = """
owners AS (
    SELECT 'shop_labels' AS table_name, id, tenant_id AS owner_id, NULL AS broken FROM shop_labels
    UNION ALL SELECT 'shop_products', id, tenant_id, NULL FROM shop_products
    UNION ALL SELECT 'shop_customers', id, tenant_id, NULL FROM shop_customers
    UNION ALL SELECT 'shop_orders', id, tenant_id, NULL FROM shop_orders
    UNION ALL
    SELECT 'shop_articles', a.id, p.tenant_id,
           CASE WHEN a.product_id IS NULL THEN 'null' WHEN p.id IS NULL THEN 'missing' END
    FROM shop_articles a LEFT JOIN shop_products p ON p.id = a.product_id
    UNION ALL
    SELECT 'shop_stock', s.id, p.tenant_id,
           CASE WHEN s.article_id IS NULL THEN 'null' WHEN a.id IS NULL THEN 'missing'
                WHEN a.product_id IS NULL THEN 'null' WHEN p.id IS NULL THEN 'missing' END
    FROM shop_stock s
    LEFT JOIN shop_articles a ON a.id = s.article_id
    LEFT JOIN shop_products p ON p.id = a.product_id
    UNION ALL
    SELECT 'shop_addresses', a.id, c.tenant_id,
           CASE WHEN a.customer_id IS NULL THEN 'null' WHEN c.id IS NULL THEN 'missing' END
    FROM shop_addresses a LEFT JOIN shop_customers c ON c.id = a.customer_id
    UNION ALL
    SELECT 'shop_order_positions', l.id, o.tenant_id,
           CASE WHEN l.order_id IS NULL THEN 'null' WHEN o.id IS NULL THEN 'missing' END
    FROM shop_order_positions l LEFT JOIN shop_orders o ON o.id = l.order_id
)"""

_LINKS_CTE = "links AS ({})".format(
    " UNION ALL ".join(
        f"""SELECT '{fk.child}' AS table_name, '{fk.column}' AS column_name, c.id,
                   '{fk.parent}' AS target_table, p.id AS target_id
            FROM {fk.child} c JOIN {fk.parent} p ON p.id = c.{fk.column}"""
        for fk in FOREIGN_KEYS
        if fk.parent in PROTECTED_TABLES
    )
)

SCOPE_CUSTOMERS = "SELECT * FROM shop_customers WHERE tenant_id = 1"

SCOPE_ARTICLES = """
SELECT * FROM shop_articles WHERE product_id IN (SELECT id FROM shop_products WHERE tenant_id = 2)
"""

SCOPE_STOCK = f"""
WITH {OWNERS_CTE}
SELECT s.* FROM shop_stock s JOIN owners USING (id) WHERE table_name = 'shop_stock' AND owner_id = 3
"""

SCOPE_ADDRESSES = """
SELECT a.* FROM shop_addresses a JOIN shop_customers c ON c.id = a.customer_id AND c.tenant_id = 2
"""

SCOPE_ORDER_POSITIONS = """
SELECT l.* FROM shop_order_positions l JOIN shop_orders o ON o.id = l.order_id AND o.tenant_id = 1
"""

TENANT_SQL_VIEWS = f"""
WITH {OWNERS_CTE},
runs(run_no, current_tenant) AS (VALUES (1, NULL), (2, 1), (3, 2), (4, 3), (5, NULL), (6, NULL))
SELECT run_no, current_tenant::BIGINT AS current_tenant,
       count(s.id) AS stock_rows, coalesce(sum(s.stock_count), 0)::BIGINT AS stock_units,
       count(l.id) AS position_rows, coalesce(sum(l.price), 0)::DECIMAL(29, 2) AS revenue,
       count(*) FILTER (table_name = 'shop_addresses') AS address_rows
FROM runs
LEFT JOIN owners o ON owner_id = current_tenant
LEFT JOIN shop_stock s ON s.id = if(table_name = 'shop_stock', o.id, NULL)
LEFT JOIN shop_order_positions l ON l.id = if(table_name = 'shop_order_positions', o.id, NULL)
GROUP BY run_no, current_tenant
"""

_VISIBLE_LINES_CTE = """
visible_lines AS (
    SELECT o.tenant_id, count(*) AS joined, count(*) FILTER (a.tenant_id = o.tenant_id) AS agreeing
    FROM shop_order_positions l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN shop_articles a ON a.id = l.article_id
    JOIN shop_products p ON p.id = a.product_id AND p.tenant_id = o.tenant_id
    GROUP BY o.tenant_id
)"""

ISOLATION_TEST_SUITE = f"""
WITH {OWNERS_CTE}, {_VISIBLE_LINES_CTE},
contexts AS (
    SELECT id::VARCHAR AS context, id AS tenant_id FROM shop_tenants
    UNION ALL VALUES ('unset', NULL), ('cleared', NULL)
)
SELECT context,
       count(*) FILTER (table_name = 'shop_labels') AS n_labels,
       count(*) FILTER (table_name = 'shop_products') AS n_products,
       count(*) FILTER (table_name = 'shop_articles') AS n_articles,
       count(*) FILTER (table_name = 'shop_stock') AS n_stock,
       count(*) FILTER (table_name = 'shop_customers') AS n_customers,
       count(*) FILTER (table_name = 'shop_addresses') AS n_addresses,
       count(*) FILTER (table_name = 'shop_orders') AS n_orders,
       count(*) FILTER (table_name = 'shop_order_positions') AS n_positions,
       coalesce(max(joined), 0) AS joined_positions,
       coalesce(max(agreeing), 0) AS consistent_positions,
       0::BIGINT AS leaked_products
FROM contexts LEFT JOIN visible_lines USING (tenant_id) LEFT JOIN owners ON owner_id = tenant_id
GROUP BY context
"""

VISIBLE_COUNTS = f"""
WITH {OWNERS_CTE}
SELECT table_name, count(*) FILTER (owner_id = 1) AS row_count
FROM unnest({list(PROTECTED_TABLES)}) AS protected(table_name) LEFT JOIN owners USING (table_name)
GROUP BY table_name
"""

SCOPED_CONSISTENCY = f"""
WITH {_VISIBLE_LINES_CTE}
SELECT t.id AS tenant_id, coalesce(joined, 0) AS visible_positions,
       coalesce(agreeing, 0) AS consistent_positions
FROM shop_tenants t LEFT JOIN visible_lines v ON v.tenant_id = t.id
"""

ISOLATION_PROBE = """
SELECT *, count(*) AS row_count
FROM (SELECT tenant_id, 'shop_products' AS table_name, tenant_id AS carried_tenant_id
      FROM shop_products
      UNION ALL
      SELECT p.tenant_id, 'shop_articles', a.tenant_id
      FROM shop_articles a JOIN shop_products p ON p.id = a.product_id)
WHERE tenant_id IN (SELECT id FROM shop_tenants)
GROUP BY ALL
"""

UNOWNED_ROWS = f"""
WITH {OWNERS_CTE}
SELECT table_name, o.id,
       coalesce(broken || '_parent', if(owner_id IS NULL, 'unassigned', 'unknown_tenant')) AS reason
FROM owners o ANTI JOIN shop_tenants t ON t.id = owner_id
"""

CROSS_TENANT_REFERENCES = f"""
WITH {OWNERS_CTE}, {_LINKS_CTE}
SELECT l.table_name, column_name, l.id, o.owner_id, target_id, t.owner_id AS target_owner_id
FROM links l
JOIN owners o ON o.table_name = l.table_name AND o.id = l.id
JOIN owners t ON t.table_name = target_table AND t.id = target_id
WHERE o.owner_id != t.owner_id
"""

EXPORT_TENANT_FOLDERS = f"""
WITH {OWNERS_CTE}
SELECT table_name, owner_id, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM owners GROUP BY ALL
"""

TENANT_EXTRACT_CLOSURE = f"""
WITH RECURSIVE {OWNERS_CTE}, {_LINKS_CTE},
reached(table_name, id, depth) USING KEY (table_name, id) AS (
    SELECT table_name, id, 0 FROM owners WHERE owner_id = 2
    UNION ALL
    SELECT DISTINCT target_table, target_id, r.depth + 1
    FROM reached r
    JOIN links l ON l.table_name = r.table_name AND l.id = r.id
    ANTI JOIN recurring.reached known ON known.table_name = target_table AND known.id = target_id
)
SELECT * FROM reached
"""

OFFBOARD_TENANT = f"""
WITH RECURSIVE {OWNERS_CTE}, {_LINKS_CTE},
staying AS (
    SELECT table_name, id FROM owners WHERE owner_id IS DISTINCT FROM 3
    UNION SELECT target_table, target_id FROM staying JOIN links USING (table_name, id)
)
SELECT o.table_name, o.id, if(s.id IS NULL, 'deleted', 'kept') AS outcome
FROM owners o LEFT JOIN staying s ON s.table_name = o.table_name AND s.id = o.id
WHERE owner_id = 3
"""
