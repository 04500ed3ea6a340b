"""DuckDB SQL equivalents of the data quality jobs, using their default arguments."""

from collections.abc import Iterable

from galleria import model


def _union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def _build_parent_relation(key: model.ForeignKey) -> str:
    return f"(FROM {key.parent} WHERE kind = '{key.kind}')" if key.kind else key.parent


CHECK_TABLE_IDS = _union(
    f"""SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
               coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_ids,
               count(id) FILTER (copies > 1) AS repeated_ids, null_ids + repeated_ids = 0 AS passed
        FROM (SELECT id, count(*) AS copies FROM {table}
              GROUP BY {"kind, id" if table == model.LOOKUPS else "id"})"""
    for table in model.SHOP_TABLES
)

CHECK_UNIQUE_VALUES = """
SELECT table_name, column_name, value_text, count(*) AS copies, min(id) AS min_id, max(id) AS max_id
FROM (SELECT 'shop_tenants', 'slug', slug, id FROM shop_tenants
      UNION ALL SELECT 'shop_tenants', 'tenant_key', tenant_key, id FROM shop_tenants
      UNION ALL SELECT 'shop_labels', 'slug_name', slug_name, id FROM shop_labels
      UNION ALL SELECT 'shop_customers', 'email', email, id FROM shop_customers
      UNION ALL SELECT 'shop_articles', 'ean', ean, id FROM shop_articles
     ) AS cells(table_name, column_name, value_text, id)
GROUP BY ALL HAVING count(value_text) > 1
"""

CHECK_NOT_NULL = _union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count,
               min(id) FILTER ({column} IS NULL) AS first_id, null_count = 0 AS passed
        FROM {table}"""
    for table, columns in model.REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_FOREIGN_KEYS = _union(
    f"""SELECT '{key.child}' AS table_name, '{key.column}' AS column_name, id,
               {key.column} AS missing_id
        FROM {key.child}
        WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT id FROM {_build_parent_relation(key)})"""
    for key in model.FOREIGN_KEYS
)

CHECK_DOMAINS = f"""
SELECT table_name, column_name, id, value_text
FROM (SELECT 'shop_products' AS table_name, id, gender, category FROM shop_products
      UNION ALL SELECT 'shop_customers', id, gender, NULL FROM shop_customers
      UNION ALL SELECT 'shop_lookups', id, gender, category FROM shop_lookups
     ) UNPIVOT (value_text FOR column_name IN (gender, category))
WHERE if(column_name = 'gender', value_text NOT IN {model.GENDERS},
         value_text NOT IN {model.CATEGORIES})
UNION ALL
SELECT 'shop_lookups', column_name, id, '[' || bounds.lower || ',' || bounds.upper || ')'
FROM shop_lookups UNPIVOT (bounds FOR column_name IN (size_us, size_uk, size_eu))
WHERE bounds.lower > bounds.upper
"""

_REFERENCES_SQL = _union(
    f"""SELECT '{key.child}' AS table_name, id, '{key.parent}' AS parent, {key.column} AS parent_id
        FROM {key.child}"""
    for key in model.PROTECTED_FOREIGN_KEYS
)

ENFORCE_CONSTRAINTS = f"""
WITH RECURSIVE offending AS (
    SELECT table_name, id, max(reason) AS reason
    FROM (SELECT table_name, id, 'domain' AS reason FROM ({CHECK_DOMAINS})
          UNION ALL SELECT table_name, id, 'dangling' FROM ({CHECK_FOREIGN_KEYS}))
    WHERE table_name != 'shop_lookups' GROUP BY ALL
), links AS ({_REFERENCES_SQL}
), ways AS (
    SELECT table_name, id, [table_name || id] AS path FROM offending
    UNION ALL
    SELECT l.table_name, l.id, list_append(path, l.table_name || l.id)
    FROM ways w JOIN links l ON l.parent = w.table_name AND l.parent_id = w.id
    WHERE NOT list_contains(path, l.table_name || l.id)
)
SELECT table_name, id, coalesce(reason, 'dependent') AS reason, min(len(path) - 1)::INT AS depth
FROM ways LEFT JOIN offending USING (table_name, id) GROUP BY ALL
"""

CHECK_RESTRICT_DELETE = """
SELECT *, stock_rows + position_rows = 0 AS deletable
FROM (SELECT a.id AS article_id, p.tenant_id AS owner_id,
             (SELECT count(*) FROM shop_stock s WHERE s.article_id = a.id) AS stock_rows,
             count(l.id) AS position_rows, count(l.id) - count(o.id) AS hidden_positions
      FROM shop_articles a
      LEFT JOIN shop_products p ON p.id = a.product_id
      LEFT JOIN shop_order_positions l ON l.article_id = a.id
      LEFT JOIN shop_orders o ON o.id = l.order_id AND o.tenant_id = p.tenant_id
      WHERE NOT a.currently_active
      GROUP BY a.id, p.tenant_id)
"""

_LENGTH_EXPRESSIONS = {"string": "length({})", "binary": "octet_length({})"}

PROFILE_COLUMNS = _union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS place,
               '{data_type}' AS data_type, count(*) AS row_count,
               count(*) FILTER (is_null) AS null_count,
               if({data_type in _LENGTH_EXPRESSIONS}, count(*) FILTER (size = 0), NULL) AS empty_count,
               max(size)::INT AS max_length
        FROM (SELECT {column} IS NULL AS is_null,
                     {_LENGTH_EXPRESSIONS.get(data_type, "NULL").format(column)} AS size FROM {table})"""
    for table in model.SHOP_TABLES
    for ordinal, (column, data_type) in enumerate(model.COLUMNS[table].items(), 1)
)

_REFERENCED_ROWS_SQL = _union(
    f"""SELECT '{key.parent}' AS table_name, id FROM {_build_parent_relation(key)}
        WHERE id IN (SELECT {key.column} FROM {key.child})"""
    for key in model.FOREIGN_KEYS
)

SCHEMA_REPORT = f"""
WITH keys(child, parent) AS (
    VALUES {", ".join(str((key.child, key.parent)) for key in model.FOREIGN_KEYS)}
),
referenced AS (SELECT table_name, count(DISTINCT id) AS ids FROM ({_REFERENCED_ROWS_SQL}) GROUP BY ALL)
SELECT table_name, row_count, count(*)::INT AS column_count,
       (SELECT count(*) FROM keys WHERE child = table_name)::INT AS parent_keys,
       (SELECT count(*) FROM keys WHERE parent = table_name)::INT AS child_keys,
       sum(null_count)::BIGINT AS null_cells, row_count - coalesce(ids, 0) AS unreferenced_rows
FROM ({PROFILE_COLUMNS}) LEFT JOIN referenced USING (table_name)
GROUP BY table_name, row_count, ids
"""

_IMPLIED_KEYS = (
    *(key for key in model.FOREIGN_KEYS if key.parent != model.LOOKUPS),
    model.ForeignKey(model.WRITES, "session_tenant_id", model.TENANTS),
    model.ForeignKey(model.WRITES, "tenant_id", model.TENANTS),
    model.ForeignKey(model.WRITES, "customer_id", model.CUSTOMERS),
    model.ForeignKey(model.WRITES, "article_id", model.ARTICLES),
)

IMPLIED_RELATIONSHIPS = _union(
    f"""SELECT '{key.child}' AS child_table, '{key.column}' AS child_column,
               '{key.parent}' AS parent_table, {key.child != model.WRITES} AS declared,
               (SELECT count({key.column}) FROM {key.child}) AS filled_rows,
               coalesce(sum(children), 0)::BIGINT AS matched_rows, count(*) AS matched_parents,
               coalesce(max(children), 0) AS max_children
        FROM (SELECT count(*) AS children
              FROM {key.child} c JOIN {key.parent} p ON p.id = c.{key.column} GROUP BY p.id)"""
    for key in _IMPLIED_KEYS
)

CONSISTENCY_AUDIT = """
SELECT (SELECT count(*) FROM shop_order_positions) AS positions, count(*) AS checked,
       count(*) FILTER (agrees) AS consistent, count(*) FILTER (NOT agrees) AS inconsistent,
       count(*) FILTER (agrees IS NULL) AS undecided
FROM (SELECT o.tenant_id = a.tenant_id AS agrees
      FROM shop_order_positions l
      JOIN shop_orders o ON o.id = l.order_id
      JOIN shop_articles a ON a.id = l.article_id)
"""

RECONCILE_ORDER_TOTALS = """
SELECT o.id AS order_id, tenant_id, total, sum(price)::DECIMAL(29, 2) AS line_sum,
       count(l.id) AS line_count,
       CASE WHEN total IS NULL THEN 'no_total' WHEN line_sum IS NULL THEN 'no_priced_lines'
            WHEN total - line_sum = shipping_cost THEN 'includes_shipping'
            ELSE 'differs' END AS finding
FROM shop_orders o LEFT JOIN shop_order_positions l ON l.order_id = o.id
GROUP BY o.id, tenant_id, total, shipping_cost HAVING total IS DISTINCT FROM line_sum
"""

AUDIT_DISCOUNTS = """
WITH exact AS (
    SELECT *, if(discount_in_percent BETWEEN 1 AND 40, 100 - discount_in_percent, NULL)
                  * (abs(original_price) * 100)::HUGEINT AS parts,
           parts // 100 + if(parts % 100 > 50 OR parts % 200 = 150, 1, 0) AS cents
    FROM shop_articles WHERE reduced_price IS NOT NULL OR discount_in_percent IS NOT NULL
)
SELECT id, original_price, discount_in_percent, reduced_price,
       ((sign(original_price) * cents)::DECIMAL(21, 0) * 0.01)::DECIMAL(19, 2) AS expected_price,
       CASE WHEN original_price IS NULL THEN 'no_original'
            WHEN discount_in_percent IS NULL THEN 'no_percent'
            WHEN discount_in_percent NOT BETWEEN 1 AND 40 THEN 'percent_range'
            WHEN reduced_price IS NULL THEN 'no_reduced'
            WHEN reduced_price != expected_price THEN 'wrong_price' END AS finding
FROM exact WHERE finding IS NOT NULL
"""

AUDIT_ADDRESS_LINKS = """
SELECT l.*,
       CASE WHEN a.id IS NULL THEN 'missing' WHEN a.customer_id IS NULL THEN 'no_holder'
            ELSE 'other_holder' END AS finding,
       (SELECT own.id FROM shop_addresses own WHERE own.customer_id = l.customer_id
        ORDER BY own.created DESC NULLS LAST, own.id DESC LIMIT 1) AS suggested_address_id
FROM (SELECT 'shop_customers', id, id, current_address_id FROM shop_customers
      UNION ALL SELECT 'shop_orders', id, customer_id, shipping_address_id FROM shop_orders
     ) AS l(table_name, id, customer_id, address_id)
LEFT JOIN shop_addresses a ON a.id = address_id
WHERE l.customer_id IS NOT NULL AND address_id IS NOT NULL
  AND a.customer_id IS DISTINCT FROM l.customer_id
"""

EXPAND_PRODUCT_VARIANTS = """
SELECT p.id AS product_id, c.color_id, s.id AS size_id, s.name AS size_name,
       count(a.id) AS article_count, min(a.id) AS article_id
FROM shop_products p
JOIN (SELECT DISTINCT product_id, color_id FROM shop_articles) c ON c.product_id = p.id
JOIN shop_lookups color ON color.id = c.color_id AND color.kind = 'color'
JOIN shop_lookups s ON s.gender = p.gender AND s.kind = 'size'
LEFT JOIN shop_articles a ON a.product_id = p.id AND a.color_id = c.color_id AND a.size_id = s.id
GROUP BY ALL
"""

DOUBLE_SUBMITTED_ORDERS = """
WITH baskets AS (
    SELECT order_id, list([article_id, amount] ORDER BY article_id, amount) AS basket
    FROM shop_order_positions GROUP BY order_id
)
SELECT order_id, customer_id, lag(id) OVER alike AS previous_order_id,
       epoch_us(order_timestamp) - epoch_us(lag(order_timestamp) OVER alike) AS gap_micros
FROM shop_orders JOIN baskets ON order_id = id
WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, tenant_id, basket ORDER BY order_timestamp, id)
QUALIFY gap_micros <= 600000000
"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE raw_traits AS (
    SELECT id, tenant_id, [email] AS texts FROM shop_customers
    WHERE lower(trim(email, ' ')) NOT LIKE '%.invalid'
    UNION ALL
    SELECT c.id, tenant_id, [c.last_name, address1, zip]
    FROM shop_customers c JOIN shop_addresses a ON a.customer_id = c.id
),
traits AS (
    SELECT id, tenant_id, [coalesce(lower(trim(text, ' ')), '') FOR text IN texts] AS trait
    FROM raw_traits WHERE NOT list_contains(trait, '')
),
links AS (SELECT id AS a, min(id) OVER (PARTITION BY tenant_id, trait) AS b FROM traits),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
labeled(id, person_id) USING KEY (id) AS (
    SELECT id, id FROM shop_customers
    UNION ALL
    SELECT b, min(l.person_id)
    FROM labeled l JOIN edges ON a = l.id JOIN recurring.labeled known ON known.id = b
    WHERE l.person_id < known.person_id GROUP BY b
)
SELECT id AS customer_id, tenant_id, person_id,
       count(*) OVER (PARTITION BY person_id) AS group_size
FROM shop_customers JOIN labeled USING (id)
"""

CLEAR_DANGLING_REFERENCES = f"""
SELECT table_name, column_name, count(*) AS cleared_rows, count(DISTINCT missing_id) AS missing_ids
FROM ({CHECK_FOREIGN_KEYS}) GROUP BY ALL
"""

MERGE_DUPLICATE_CUSTOMERS = f"""
SELECT customer_id, tenant_id, person_id,
       (SELECT count(*) FROM shop_addresses WHERE customer_id = g.customer_id) AS moved_addresses,
       (SELECT count(*) FROM shop_orders WHERE customer_id = g.customer_id) AS moved_orders
FROM ({CUSTOMER_IDENTITY_GROUPS}) g WHERE customer_id != person_id
"""
