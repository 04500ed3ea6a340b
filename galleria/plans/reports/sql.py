"""DuckDB SQL equivalents of the reports, using their default arguments."""

_KNOWN_TENANT_FILTER = "tenant_id IN (SELECT id FROM shop_tenants)"

_RANKED_CUSTOMERS_SQL = """
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY last_name, first_name, id)::INT AS place,
       id, first_name, last_name, email
FROM shop_customers QUALIFY place <= 10
"""

_RANKED_ORDERS_SQL = """
SELECT o.tenant_id,
       row_number() OVER (
           PARTITION BY o.tenant_id ORDER BY order_timestamp DESC NULLS FIRST, o.id)::INT AS place,
       o.id, first_name, last_name, total, order_timestamp
FROM shop_orders o JOIN shop_customers c ON c.id = o.customer_id AND c.tenant_id = o.tenant_id
QUALIFY place <= 10
"""

_RANKED_PRODUCTS_SQL = """
SELECT tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY name, id)::INT AS place,
       id, name, category,
       (SELECT name FROM shop_labels l WHERE l.id = p.label_id AND l.tenant_id = p.tenant_id)
           AS label_name
FROM shop_products p QUALIFY place <= 10
"""

_SALES_CTE = """
sales AS (
    SELECT l.order_id, l.amount, l.price, o.tenant_id, o.customer_id, p.tenant_id AS supplier_id,
           p.id AS product_id, p.name, p.category, p.gender
    FROM shop_order_positions l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN shop_articles a ON a.id = l.article_id
    JOIN shop_products p ON p.id = a.product_id
),
own_sales AS (FROM sales WHERE tenant_id = supplier_id)"""

CUSTOMER_DIRECTORY = (
    f"SELECT * FROM ({_RANKED_CUSTOMERS_SQL}) WHERE {_KNOWN_TENANT_FILTER}"
)

RECENT_ORDERS = f"SELECT * FROM ({_RANKED_ORDERS_SQL}) WHERE {_KNOWN_TENANT_FILTER}"

PRODUCT_CATALOG = f"SELECT * FROM ({_RANKED_PRODUCTS_SQL}) WHERE {_KNOWN_TENANT_FILTER}"

ENTITY_SAMPLE = f"""
SELECT *
FROM (SELECT tenant_id, 'Product' AS entity_type, id, name FROM shop_products
      UNION ALL
      SELECT tenant_id, 'Customer', id, first_name || ' ' || last_name FROM shop_customers)
WHERE {_KNOWN_TENANT_FILTER}
QUALIFY row_number() OVER (PARTITION BY tenant_id, entity_type ORDER BY id) <= 3
"""

REVENUE_BY_TENANT = """
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, tenant_id)::INT AS place
FROM (SELECT id AS tenant_id, name AS tenant_name,
             (SELECT count(*) FROM shop_customers c WHERE c.tenant_id = t.id) AS total_customers,
             (SELECT count(*) FROM shop_orders o WHERE o.tenant_id = t.id) AS total_orders,
             coalesce((SELECT sum(total) FROM shop_orders o WHERE o.tenant_id = t.id), 0)
                 ::DECIMAL(29, 2) AS total_revenue
      FROM shop_tenants t)
"""

TENANT_DISTRIBUTION = """
SELECT table_name, tenant_id, count(*) AS row_count
FROM (SELECT 'shop_labels' AS table_name, tenant_id FROM shop_labels
      UNION ALL SELECT 'shop_products', tenant_id FROM shop_products
      UNION ALL SELECT 'shop_articles', tenant_id FROM shop_articles
      UNION ALL SELECT 'shop_customers', tenant_id FROM shop_customers
      UNION ALL SELECT 'shop_orders', tenant_id FROM shop_orders)
GROUP BY ALL
"""

TENANT_DEMO_SESSION = f"""
SELECT 'tenants' AS section, NULL::BIGINT AS tenant_id,
       row_number() OVER (ORDER BY name, id)::INT AS place, id AS row_id,
       NULL::DECIMAL(29, 2) AS figure
FROM shop_tenants
UNION ALL
SELECT 'customers', tenant_id, place, id, NULL FROM ({_RANKED_CUSTOMERS_SQL}) WHERE tenant_id IN (1, 2)
UNION ALL
SELECT 'orders', tenant_id, place, id, NULL FROM ({_RANKED_ORDERS_SQL}) WHERE tenant_id IN (1, 2)
UNION ALL SELECT 'products', 1, place, id, NULL FROM ({_RANKED_PRODUCTS_SQL}) WHERE tenant_id = 1
UNION ALL SELECT 'revenue', 3, place, tenant_id, total_revenue FROM ({REVENUE_BY_TENANT})
UNION ALL SELECT 'customer_count', 1, 1, NULL, count(*) FROM shop_customers WHERE tenant_id = 1
UNION ALL SELECT 'order_count', 1, 1, NULL, count(*) FROM shop_orders WHERE tenant_id = 1
"""

ORDER_LINE_FACTS = """
SELECT l.id AS position_id, l.order_id, o.tenant_id,
       timezone('UTC', order_timestamp)::DATE AS order_date, l.article_id, amount, price,
       c.gender AS customer_gender, p.id AS product_id, p.name AS product_name, p.category,
       if(p.id IS NULL, NULL, color.name) AS color_name,
       if(p.id IS NULL, NULL, size.name) AS size_name, brand.name AS label_name
FROM shop_order_positions l
JOIN shop_orders o ON o.id = l.order_id AND o.tenant_id IS NOT NULL
LEFT JOIN shop_customers c ON c.id = o.customer_id AND c.tenant_id = o.tenant_id
LEFT JOIN shop_articles a ON a.id = l.article_id
LEFT JOIN shop_products p ON p.id = a.product_id AND p.tenant_id = o.tenant_id
LEFT JOIN shop_labels brand ON brand.id = p.label_id AND brand.tenant_id = o.tenant_id
LEFT JOIN shop_lookups color ON color.id = a.color_id AND color.kind = 'color'
LEFT JOIN shop_lookups size ON size.id = a.size_id AND size.kind = 'size'
"""

MONTHLY_TENANT_REVENUE = f"""
WITH dated AS (
    SELECT *, date_trunc('month', timezone('UTC', order_timestamp))::DATE AS month_start
    FROM shop_orders WHERE order_timestamp IS NOT NULL AND {_KNOWN_TENANT_FILTER}
),
calendar AS (
    SELECT tenant_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated GROUP BY tenant_id
),
months AS (
    SELECT tenant_id, month_start, count(id) AS order_count, count(DISTINCT customer_id) AS buyers,
           coalesce(sum(total), 0)::DECIMAL(29, 2) AS revenue
    FROM calendar LEFT JOIN dated USING (tenant_id, month_start) GROUP BY ALL
)
SELECT *, (revenue - lag(revenue) OVER in_time)::DECIMAL(29, 2) AS revenue_change,
       (sum(revenue) OVER in_time)::DECIMAL(29, 2) AS running_revenue
FROM months WINDOW in_time AS (PARTITION BY tenant_id ORDER BY month_start)
"""

CUSTOMER_COHORTS = """
WITH dated AS (
    SELECT o.tenant_id, customer_id,
           date_trunc('month', timezone('UTC', order_timestamp))::DATE AS ordered,
           min(ordered) OVER (PARTITION BY customer_id) AS cohort_month
    FROM shop_orders o JOIN shop_customers c ON c.id = o.customer_id AND c.tenant_id = o.tenant_id
    WHERE order_timestamp IS NOT NULL
),
cohorts AS (
    SELECT tenant_id, cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM dated GROUP BY ALL
)
SELECT tenant_id, cohort_month, date_diff('month', cohort_month, ordered)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (tenant_id, cohort_month)
GROUP BY tenant_id, cohort_month, months_since, cohort_size
"""

CATEGORY_SALES_ROLLUP = f"""
WITH {_SALES_CTE}
SELECT (3 - grouping(tenant_id) - grouping(category) - grouping(gender))::INT AS detail,
       tenant_id, category, gender, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount), 0)::BIGINT AS units, coalesce(sum(price), 0)::DECIMAL(29, 2) AS revenue
FROM own_sales GROUP BY ROLLUP (tenant_id, category, gender) HAVING count(*) > 0
"""

TOP_PRODUCTS_PER_TENANT = f"""
WITH {_SALES_CTE}
SELECT tenant_id,
       row_number() OVER (
           PARTITION BY tenant_id ORDER BY coalesce(sum(price), 0) DESC, product_id)::INT AS place,
       product_id, name AS product_name, coalesce(sum(price), 0)::DECIMAL(29, 2) AS revenue,
       coalesce(sum(amount), 0)::BIGINT AS units, count(DISTINCT customer_id) AS buyers
FROM own_sales GROUP BY tenant_id, product_id, name QUALIFY place <= 10
"""

CROSS_TENANT_SALES = f"""
WITH {_SALES_CTE},
pairs AS (
    SELECT tenant_id AS seller_id, supplier_id, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count,
           coalesce(sum(price), 0)::DECIMAL(29, 2) AS revenue
    FROM sales WHERE tenant_id != supplier_id GROUP BY ALL
)
SELECT p.*, (p.revenue - coalesce(r.revenue, 0))::DECIMAL(29, 2) AS balance
FROM pairs p LEFT JOIN pairs r ON r.seller_id = p.supplier_id AND r.supplier_id = p.seller_id
"""

STOCK_COVER = """
SELECT *, if(units_sold > 0, 90 * greatest(on_hand, 0) / units_sold, NULL) AS days_of_cover
FROM (SELECT a.id AS article_id, p.tenant_id,
             coalesce((SELECT sum(stock_count) FROM shop_stock s WHERE s.article_id = a.id), 0)
                 ::BIGINT AS on_hand,
             coalesce((SELECT sum(amount)
                       FROM shop_order_positions l JOIN shop_orders o ON o.id = l.order_id
                       WHERE l.article_id = a.id AND order_timestamp >= '2025-10-03 00:00:00+00'
                         AND order_timestamp < '2026-01-01 00:00:00+00'), 0)::BIGINT AS units_sold
      FROM shop_articles a JOIN shop_products p ON p.id = a.product_id
      WHERE p.tenant_id IS NOT NULL)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_SALES_CTE},
contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
           count(DISTINCT order_id) OVER (PARTITION BY tenant_id) AS all_baskets
    FROM (SELECT DISTINCT tenant_id, order_id, product_id FROM own_sales)
)
SELECT a.tenant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       together * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.tenant_id, product_a, product_b, baskets_a, baskets_b, a.all_baskets
HAVING together >= 2
"""
