"""DuckDB reference queries for the results of the write jobs, run with default arguments."""

from galleria.plans.tenancy.sql import OWNERS_CTE

_REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM shop_writes)"

_ACCEPTED_UPDATES_CTE = f"""
{_REQUESTS_CTE},
accepted AS (
    SELECT w.* FROM requests w
    JOIN shop_customers c ON c.id = w.customer_id AND c.tenant_id = w.session_tenant_id
    WHERE entity = 'customer' AND op = 'update' AND coalesce(w.tenant_id, c.tenant_id) = c.tenant_id
)"""

TENANT_INSERT_CUSTOMERS = f"""
WITH {_REQUESTS_CTE},
judged AS (
    SELECT *, CASE WHEN session_tenant_id IS NULL THEN 'no_session'
                   WHEN tenant_id IS DISTINCT FROM session_tenant_id THEN 'policy'
                   WHEN tenant_id NOT IN (SELECT id FROM shop_tenants) THEN 'unknown_tenant'
                   ELSE 'inserted' END AS outcome
    FROM requests WHERE entity = 'customer' AND op = 'insert'
)
SELECT write_id, outcome,
       if(outcome = 'inserted', (SELECT coalesce(max(id), 0) FROM shop_customers), NULL)
           + row_number() OVER (PARTITION BY outcome ORDER BY write_id) AS customer_id,
       tenant_id, email, if(outcome = 'inserted', issued_at, NULL) AS created
FROM judged
"""

TENANT_UPDATE_CUSTOMERS = f"""
WITH {_ACCEPTED_UPDATES_CTE}
SELECT c.id,
       coalesce(any_value(w.first_name ORDER BY issued_at DESC, write_id DESC), c.first_name)
           AS first_name,
       coalesce(any_value(w.last_name ORDER BY issued_at DESC, write_id DESC), c.last_name)
           AS last_name,
       coalesce(any_value(w.email ORDER BY issued_at DESC, write_id DESC), c.email) AS email,
       c.tenant_id, coalesce(max(issued_at), c.updated) AS updated, count(write_id) AS applied
FROM shop_customers c LEFT JOIN accepted w ON w.customer_id = c.id
GROUP BY c.id, c.first_name, c.last_name, c.email, c.tenant_id, c.updated
"""

TENANT_DELETE_CUSTOMERS = f"""
WITH {_REQUESTS_CTE},
visible AS (
    SELECT write_id,
           (SELECT count(*) FROM shop_addresses a WHERE a.customer_id = c.id) AS addresses,
           (SELECT count(*) FROM shop_orders o WHERE o.customer_id = c.id) AS orders,
           row_number() OVER (PARTITION BY c.id ORDER BY issued_at, write_id) AS turn
    FROM requests w
    JOIN shop_customers c ON c.id = w.customer_id AND c.tenant_id = w.session_tenant_id
    WHERE entity = 'customer' AND op = 'delete'
)
SELECT write_id, customer_id,
       CASE WHEN addresses + orders > 0 THEN 'blocked' WHEN turn = 1 THEN 'deleted'
            ELSE 'not_visible' END AS outcome,
       coalesce(addresses, 0) AS blocking_addresses, coalesce(orders, 0) AS blocking_orders
FROM requests LEFT JOIN visible USING (write_id)
WHERE entity = 'customer' AND op = 'delete'
"""

CUSTOMER_EMAIL_HISTORY = f"""
WITH {_ACCEPTED_UPDATES_CTE},
changes AS (
    FROM (SELECT id AS customer_id, email FROM shop_customers
          UNION ALL BY NAME
          SELECT customer_id, email, issued_at, write_id FROM accepted WHERE email IS NOT NULL)
    QUALIFY write_id IS NULL OR email IS DISTINCT FROM lag(email) OVER (
        PARTITION BY customer_id ORDER BY issued_at NULLS FIRST, write_id)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version, email, issued_at AS valid_from,
       lead(issued_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY issued_at NULLS FIRST, write_id)
"""

TENANT_BULK_DISCOUNT = """
SELECT id, original_price,
       if(hit, round(original_price * 0.6, 2), reduced_price)::DECIMAL(19, 2) AS reduced_price,
       if(hit, 40, discount_in_percent) AS discount_in_percent, hit
FROM (SELECT a.*, p.id IS NOT NULL AND original_price IS NOT NULL AS hit
      FROM shop_articles a
      LEFT JOIN shop_products p ON p.id = a.product_id AND p.tenant_id = 1 AND category = 'Apparel')
"""

TENANT_PURGE_ARTICLES = """
SELECT a.id, a.product_id,
       if(EXISTS (FROM shop_stock WHERE article_id = a.id)
          OR EXISTS (FROM shop_order_positions WHERE article_id = a.id),
          'blocked', 'deleted') AS outcome
FROM shop_articles a JOIN shop_products p ON p.id = a.product_id
WHERE p.tenant_id = 1 AND NOT a.currently_active
"""

MERGE_STOCK_WRITES = """
WITH latest AS (
    SELECT w.* FROM shop_writes w
    JOIN shop_articles a ON a.id = w.article_id
    JOIN shop_products p ON p.id = a.product_id AND p.tenant_id = w.session_tenant_id
    WHERE entity = 'stock' AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY issued_at DESC, write_id DESC) = 1
)
SELECT id, article_id, if(op IS NULL, stock_count, quantity) AS stock_count,
       if(op IS NULL, 'untouched', 'updated') AS outcome
FROM shop_stock LEFT JOIN latest USING (article_id) WHERE op IS DISTINCT FROM 'delete'
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shop_stock) + row_number() OVER (ORDER BY article_id),
       article_id, quantity, 'inserted'
FROM latest ANTI JOIN shop_stock USING (article_id) WHERE op = 'upsert'
"""

PLACE_BASKET_ORDERS = f"""
WITH {_REQUESTS_CTE},
lines AS (
    SELECT write_id, basket_ref, w.customer_id, c.tenant_id, current_address_id, article_id,
           coalesce(quantity, 1) AS amount,
           amount * coalesce(reduced_price, original_price) AS price,
           a.id IS NOT NULL AND c.id IS NOT NULL AS is_fine
    FROM requests w
    LEFT JOIN shop_customers c ON c.id = w.customer_id AND c.tenant_id = w.session_tenant_id
    LEFT JOIN shop_articles a ON a.id = w.article_id
    WHERE entity = 'basket'
),
baskets AS (
    SELECT basket_ref, sum(price) AS total, row_number() OVER (ORDER BY min(write_id)) AS basket_no
    FROM lines WHERE basket_ref IS NOT NULL
    GROUP BY basket_ref HAVING bool_and(is_fine) AND count(DISTINCT customer_id) = 1
)
SELECT write_id,
       (SELECT coalesce(max(id), 0) FROM shop_order_positions)
           + row_number() OVER (ORDER BY write_id) AS position_id,
       (SELECT coalesce(max(id), 0) FROM shop_orders) + basket_no AS order_id,
       customer_id, tenant_id, current_address_id AS shipping_address_id, article_id, amount,
       price::DECIMAL(29, 2) AS price, total::DECIMAL(29, 2) AS total,
       3.90::DECIMAL(19, 2) AS shipping_cost
FROM lines JOIN baskets USING (basket_ref)
"""

TRY_UPDATES = f"""
WITH {OWNERS_CTE},
own AS (SELECT table_name, id FROM owners WHERE owner_id = 1),
hits(statement_no, table_name, id, before, after, violation) AS (
    SELECT 1, 'shop_stock', id, stock_count::TEXT, (stock_count + 10)::TEXT, NULL
    FROM shop_stock WHERE stock_count < 3
    UNION ALL
    SELECT 2, 'shop_products', id, NULL, 'Apparel', NULL FROM shop_products WHERE category IS NULL
    UNION ALL
    SELECT 3, 'shop_customers', id, NULL, 'robot', 'domain' FROM shop_customers WHERE gender IS NULL
    UNION ALL
    SELECT 4, 'shop_articles', id, tenant_id::TEXT, NULL, if(tenant_id IS NULL, NULL, 'not_null')
    FROM shop_articles
    UNION ALL
    SELECT 5, 'shop_labels', id, tenant_id::TEXT, '2', 'policy' FROM shop_labels
    UNION ALL
    SELECT 6, 'shop_addresses', a.id, customer_id::TEXT, (customer_id + 1)::TEXT,
           if(c.tenant_id = 1, NULL, 'policy')
    FROM shop_addresses a LEFT JOIN shop_customers c ON c.id = customer_id + 1
    UNION ALL
    SELECT 7, 'shop_order_positions', id, article_id::TEXT, (article_id + 1)::TEXT,
           if(article_id + 1 IN (SELECT id FROM shop_articles), NULL, 'key')
    FROM shop_order_positions WHERE article_id IS NOT NULL
    UNION ALL
    SELECT 8, 'shop_orders', id, id::TEXT, (-id)::TEXT,
           if(id != 0 AND (id IN (SELECT order_id FROM shop_order_positions)
               OR -id IN (SELECT id FROM shop_orders WHERE tenant_id IS DISTINCT FROM 1)),
              'key', NULL)
    FROM shop_orders
)
SELECT statement_no, id, violation, committed, if(committed, after, before) AS value_text
FROM (SELECT *, count(violation) OVER (PARTITION BY statement_no) = 0 AS committed
      FROM hits SEMI JOIN own USING (table_name, id))
"""
