"""DuckDB SQL equivalents of the migration jobs, using their default arguments."""

_ASSIGNED_CATALOG_CTE = """
settled_products AS (
    SELECT id, coalesce(tenant_id, (row_number() OVER turns - 1) % 3 + 1) AS tenant_id
    FROM shop_products WINDOW turns AS (PARTITION BY tenant_id ORDER BY id)
),
settled_articles AS (
    SELECT a.id, coalesce(a.tenant_id, p.tenant_id) AS tenant_id
    FROM shop_articles a LEFT JOIN settled_products p ON p.id = a.product_id
),
order_tenants AS (
    SELECT order_id, list_sort(list_distinct(list(a.tenant_id))) AS tenants
    FROM shop_order_positions l JOIN settled_articles a ON a.id = l.article_id
    GROUP BY order_id
),
conflicts AS (
    SELECT order_id, customer_id, len(tenants) AS tenant_count, tenants[1] AS primary_tenant_id
    FROM order_tenants JOIN shop_orders ON id = order_id AND tenant_id IS NULL
)"""

_ROUND_ROBIN_CTE = """
deals AS (
    SELECT id, row_number() OVER (ORDER BY id) AS deal_no,
           listed[(deal_no - 1) % len(listed) + 1] AS tenant_id
    FROM (SELECT id, (SELECT list(id ORDER BY id) FROM shop_tenants) AS listed
          FROM shop_customers WHERE tenant_id IS NULL)
)"""

_PURCHASES_CTE = """
purchases AS (
    SELECT o.customer_id, p.id AS product_id, p.tenant_id
    FROM shop_order_positions l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN shop_customers c ON c.id = o.customer_id AND c.tenant_id IS NULL
    JOIN shop_articles a ON a.id = l.article_id
    JOIN shop_products p ON p.id = a.product_id
)"""

MIGRATE_TO_TENANTS = f"""
WITH {_ASSIGNED_CATALOG_CTE}, {_ROUND_ROBIN_CTE},
settled_customers AS (
    SELECT c.id,
           coalesce((SELECT min(primary_tenant_id) FROM conflicts
                     WHERE customer_id = c.id AND tenant_count > 1),
                    c.tenant_id, d.tenant_id) AS tenant_id
    FROM shop_customers c LEFT JOIN deals d USING (id)
)
SELECT 'shop_products' AS table_name, id, tenant_id FROM settled_products
UNION ALL SELECT 'shop_articles', id, tenant_id FROM settled_articles
UNION ALL SELECT 'shop_customers', id, tenant_id FROM settled_customers
UNION ALL
SELECT 'shop_orders', o.id, coalesce(o.tenant_id, c.tenant_id)
FROM shop_orders o LEFT JOIN settled_customers c ON c.id = o.customer_id
"""

ORDER_TENANT_CONFLICTS = f"WITH {_ASSIGNED_CATALOG_CTE} SELECT * FROM conflicts"

DEAL_CUSTOMERS_ROUND_ROBIN = f"""
WITH {_ROUND_ROBIN_CTE}
SELECT d.id AS customer_id, deal_no, d.tenant_id, count(o.id) AS inherited_orders
FROM deals d LEFT JOIN shop_orders o ON o.customer_id = d.id AND o.tenant_id IS NULL
GROUP BY ALL
"""

ASSIGN_CUSTOMERS_BY_PURCHASES = f"""
WITH {_PURCHASES_CTE},
winners AS (
    SELECT customer_id, tenant_id, count(*) AS votes,
           sum(count(*)) OVER (PARTITION BY customer_id) AS all_votes
    FROM purchases WHERE tenant_id IS NOT NULL GROUP BY customer_id, tenant_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY votes DESC, tenant_id) = 1
)
SELECT c.id AS customer_id, w.tenant_id, coalesce(votes, 0) AS votes,
       coalesce(all_votes, 0)::BIGINT AS all_votes
FROM shop_customers c LEFT JOIN winners w ON w.customer_id = c.id
WHERE c.tenant_id IS NULL
"""

CONFLICT_FREE_GROUPS = f"""
WITH RECURSIVE {_PURCHASES_CTE},
nodes AS (
    SELECT {{kind: 'customer', id: id}} AS node FROM shop_customers WHERE tenant_id IS NULL
    UNION ALL SELECT {{kind: 'product', id: id}} FROM shop_products WHERE tenant_id IS NULL
),
bought AS (
    SELECT {{kind: 'customer', id: customer_id}} AS a, {{kind: 'product', id: product_id}} AS b
    FROM purchases WHERE tenant_id IS NULL
),
edges AS (SELECT a, b FROM bought UNION SELECT b, a FROM bought),
labeled(node, lowest) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT b, min(l.lowest)
    FROM labeled l JOIN edges ON a = l.node JOIN recurring.labeled known ON known.node = b
    WHERE l.lowest < known.lowest GROUP BY b
)
SELECT node.kind AS node_type, node.id AS node_id, lowest.kind AS group_type, lowest.id AS group_id,
       count(*) FILTER (node.kind = 'customer') OVER members AS group_customers,
       count(*) FILTER (node.kind = 'product') OVER members AS group_products
FROM labeled WINDOW members AS (PARTITION BY lowest)
"""

COPY_SHARED_GOODS = """
WITH sold AS (
    SELECT o.tenant_id, a.id, p.id AS product_id, p.label_id, count(*) AS referring_rows
    FROM shop_order_positions l
    JOIN shop_orders o ON o.id = l.order_id AND o.tenant_id IS NOT NULL
    JOIN shop_articles a ON a.id = l.article_id
    JOIN shop_products p ON p.id = a.product_id
    WHERE p.tenant_id IS DISTINCT FROM o.tenant_id GROUP BY ALL
),
offered AS (
    SELECT tenant_id, id, label_id FROM shop_products WHERE tenant_id IS NOT NULL
    UNION SELECT tenant_id, product_id, label_id FROM sold
),
copies(table_name, tenant_id, old_id, referring_rows, last_id) AS (
    SELECT 'shop_articles', tenant_id, id, referring_rows, (SELECT max(id) FROM shop_articles)
    FROM sold
    UNION ALL
    SELECT 'shop_products', tenant_id, product_id, count(*), (SELECT max(id) FROM shop_products)
    FROM sold GROUP BY tenant_id, product_id
    UNION ALL
    SELECT 'shop_labels', p.tenant_id, l.id, count(*), (SELECT max(id) FROM shop_labels)
    FROM offered p JOIN shop_labels l ON l.id = p.label_id
    WHERE l.tenant_id IS DISTINCT FROM p.tenant_id GROUP BY p.tenant_id, l.id
)
SELECT table_name, tenant_id, old_id,
       last_id + row_number() OVER (PARTITION BY table_name ORDER BY old_id, tenant_id) AS new_id,
       referring_rows
FROM copies
"""
