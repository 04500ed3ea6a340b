"""DuckDB reference query for the repricing job.

Randomly generated tables are tested by checking their properties instead.
"""

REPRICE_ORDERS = """
SELECT o.id AS order_id, count(l.id) AS line_count,
       count(coalesce(reduced_price, original_price)) AS priced_lines,
       sum(coalesce(reduced_price, original_price))::DECIMAL(29, 2) AS new_total,
       3.90::DECIMAL(19, 2) AS shipping_cost, c.current_address_id AS shipping_address_id
FROM shop_orders o
LEFT JOIN shop_order_positions l ON l.order_id = o.id
LEFT JOIN shop_articles a ON a.id = l.article_id
LEFT JOIN shop_customers c ON c.id = o.customer_id
GROUP BY o.id, c.current_address_id
"""
