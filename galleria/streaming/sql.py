"""DuckDB reference queries for the streaming jobs' results once all rows have arrived."""

from galleria.plans.dumps.sql import VALID_LINES

STREAM_DUMP_INGEST = f"""
SELECT *, count(*) OVER (PARTITION BY table_name, id) AS versions
FROM ({VALID_LINES}) WHERE table_name != 'tenants'
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY file_name DESC, line_no DESC) = 1
"""

STREAM_DAILY_REVENUE = """
SELECT tenant_id, timezone('UTC', order_timestamp)::DATE AS order_date, count(*) AS order_count,
       coalesce(sum(total), 0)::DECIMAL(29, 2) AS revenue,
       count(*) FILTER (created > order_timestamp + INTERVAL 24 HOURS) AS late_orders
FROM shop_orders WHERE order_timestamp IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_COMPLETION = """
SELECT o.id AS order_id, tenant_id, count(l.id) AS timely_lines,
       sum(price)::DECIMAL(29, 2) AS timely_sum, coalesce(timely_sum = total, false) AS is_complete
FROM shop_orders o
LEFT JOIN shop_order_positions l
       ON l.order_id = o.id AND l.created BETWEEN o.created AND o.created + INTERVAL 1 HOUR
GROUP BY o.id, tenant_id, total
"""

STREAM_CONSISTENCY_ALERTS = """
SELECT l.id AS position_id, order_id, article_id, o.tenant_id AS order_tenant_id,
       a.tenant_id AS article_tenant_id, price
FROM shop_order_positions l
JOIN shop_orders o ON o.id = l.order_id
JOIN shop_articles a ON a.id = l.article_id AND a.tenant_id != o.tenant_id
"""

STREAM_ROUTE_TENANT_WRITES = """
WITH judged AS (
    SELECT w.*,
           CASE WHEN entity = 'stock' THEN p.tenant_id
                WHEN entity = 'customer' AND op = 'insert' THEN w.tenant_id
                ELSE c.tenant_id END AS target,
           target = session_tenant_id AND (w.tenant_id IS NULL OR w.tenant_id = target) AS passes
    FROM (SELECT DISTINCT * FROM shop_writes) w
    LEFT JOIN shop_customers c ON c.id = w.customer_id
    LEFT JOIN shop_articles a ON a.id = w.article_id
    LEFT JOIN shop_products p ON p.id = a.product_id
)
SELECT session_tenant_id, timezone('UTC', issued_at)::DATE AS issued_date, entity,
       count(*) FILTER (passes) AS allowed, count(*) FILTER (passes IS NOT TRUE) AS denied
FROM judged GROUP BY ALL
"""

STREAM_STOCK_LEVELS = """
WITH counted AS (
    SELECT w.*, count(*) FILTER (entity = 'stock') OVER (
               PARTITION BY article_id ORDER BY issued_at, write_id
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_recounts
    FROM (SELECT DISTINCT * FROM shop_writes) w
    JOIN shop_articles a ON a.id = w.article_id
    JOIN shop_products p ON p.id = a.product_id AND p.tenant_id = w.session_tenant_id
    WHERE entity IN ('stock', 'basket')
),
opening AS (SELECT article_id, sum(stock_count) AS stored FROM shop_stock GROUP BY article_id)
SELECT article_id,
       (if(bool_or(entity = 'stock'), 0, coalesce(stored, 0))
        + sum(CASE WHEN later_recounts > 0 THEN 0
                   WHEN entity = 'basket' THEN -coalesce(quantity, 1)
                   WHEN op = 'delete' THEN 0
                   ELSE coalesce(quantity, 0) END))::BIGINT AS stock_level,
       count(*) AS write_count, max(issued_at) AS last_issued_at
FROM counted LEFT JOIN opening USING (article_id) GROUP BY article_id, stored
"""
