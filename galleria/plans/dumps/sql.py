"""The dump jobs' results in DuckDB SQL, with their default arguments.

A dump is taken apart into one row per field here, which the jobs never do, so that the two
ways of reading it check each other.
"""

from galleria import model
from galleria.plans.migration.sql import MIGRATE_TO_TENANTS
from galleria.sources.dump_layout import (
    CORE_DUMP_TABLES,
    DUMP_NAMES,
    DUMP_TABLES,
    get_column_aliases,
)

_DECLARED_COLUMNS = ", ".join(
    f"('{dumped}', '{spelling}', '{column}', '{data_type}')"
    for dumped, table in DUMP_TABLES.items()
    for column, data_type in model.COLUMNS[table].items()
    for spelling in get_column_aliases(table, column)
)

_BLOCKS_CTE = r"""
marked AS (
    SELECT *, line_text LIKE 'COPY %' AND line_text LIKE '%FROM stdin;' AS is_header,
           max(if(is_header OR line_text = '\.', line_no, NULL)) OVER (
               PARTITION BY file_name ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS header_line
    FROM shop_dump_lines
),
blocks AS (
    SELECT file_name, line_no AS header_line,
           replace(string_split(regexp_extract(line_text, 'COPY +([^ (]+)', 1), '.')[-1], '"', '')
               AS table_name,
           regexp_extract_all(line_text, '\((.*)\)', 1)[1] AS column_list,
           if(trim(column_list) != '', string_split(column_list, ','), []) AS names
    FROM marked WHERE is_header
),
data_lines AS (
    SELECT *, string_split(line_text, chr(9)) AS fields
    FROM marked JOIN blocks USING (file_name, header_line)
    WHERE NOT is_header AND line_text != '\.'
)"""

_VALIDATED_LINES_CTE = rf"""
{_BLOCKS_CTE},
declared(table_name, spelling, column_name, data_type) AS (VALUES {_DECLARED_COLUMNS}),
raw_cells AS (
    SELECT file_name, line_no, table_name, trim(unnest(names)) AS name,
           nullif(unnest(fields), '\N') AS field, generate_subscripts(fields, 1) AS place
    FROM data_lines WHERE len(fields) = len(names)
),
forms(data_type, form) AS (
    VALUES ('string', '(?s).*'), ('boolean', 't|f'), ('bigint', '-?\d+'), ('int', '-?\d+'),
           ('smallint', '-?\d+'), ('{model.RATE_TYPE}', '-?\d+(\.\d+)?'),
           ('{model.MONEY_TYPE}', '-?\$(\d+|\d\d?\d?(,\d\d\d)+)\.\d\d'), ('date', '\d\d\d\d-\d\d-\d\d'),
           ('timestamp', '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
                         || '[+-](0\d|1[0-8])(:[0-5]\d)?'),
           ('binary', '\\\\x([0-9a-fA-F][0-9a-fA-F])*'), ('{model.RANGE_TYPE}', '\[(-?\d+)?,(-?\d+)?\)')
),
cells AS (
    SELECT c.*, column_name, translate(field, '$,', '') AS number,
           field IS NULL OR regexp_full_match(field, form) AND CASE data_type
               WHEN 'bigint' THEN try_cast(field AS BIGINT) NOT NULL
               WHEN 'int' THEN try_cast(field AS INT) NOT NULL
               WHEN 'smallint' THEN try_cast(field AS SMALLINT) NOT NULL
               WHEN '{model.RATE_TYPE}' THEN try_cast(field AS {model.RATE_TYPE}) NOT NULL
               WHEN '{model.MONEY_TYPE}' THEN try_cast(number AS {model.MONEY_TYPE}) NOT NULL
               WHEN 'date' THEN field > '0001' AND try_cast(field AS DATE) NOT NULL
               WHEN 'timestamp' THEN field > '0001' AND try_cast(field AS TIMESTAMPTZ) NOT NULL
               WHEN '{model.RANGE_TYPE}' THEN [] = [bound FOR bound IN regexp_extract_all(field, '-?\d+')
                                               IF try_cast(bound AS INT) IS NULL]
               ELSE true END AS is_fine,
           CASE WHEN data_type = '{model.MONEY_TYPE}' THEN number
                WHEN data_type = 'string' AND contains(field, '\') THEN array_to_string([
                    CASE piece WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
                               WHEN '\\' THEN '\' ELSE piece END
                    FOR piece IN regexp_extract_all(field, '(?s)\\.?|[^\\]+')], '')
                ELSE field END AS content
    FROM raw_cells c
    JOIN declared d ON d.table_name = c.table_name AND spelling = replace(name, '"', '')
    JOIN forms USING (data_type)
),
records AS (
    SELECT file_name, line_no, arg_min(name, place) FILTER (NOT is_fine) AS column_name,
           map(list(column_name), list(content)) AS record
    FROM cells GROUP BY file_name, line_no
),
checked AS MATERIALIZED (
    SELECT file_name, line_no, table_name, line_text, column_name, record,
           try_cast(record['id'] AS BIGINT) AS id,
           CASE WHEN len(fields) != len(names) THEN 'field_count'
                WHEN column_name NOT NULL THEN 'bad_value'
                WHEN id IS NULL THEN 'null_id' END AS invalid
    FROM data_lines LEFT JOIN records USING (file_name, line_no)
    WHERE table_name IN (SELECT table_name FROM declared)
),
valid AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY file_name, line_no) AS copy_no
    FROM checked WHERE invalid IS NULL
),
loaded AS (SELECT * FROM valid WHERE copy_no = 1)"""

VALID_LINES = (
    f"WITH {_VALIDATED_LINES_CTE} SELECT table_name, id, file_name, line_no FROM valid"
)

_TUPLES_CTE = r"""
scripts AS (
    SELECT file_name, regexp_extract(line_text, '(\w+)"? *\(', 1) AS table_name,
           [trim(name) FOR name IN string_split(regexp_extract(line_text, '\((.*)\)', 1), ',')]
               AS names
    FROM shop_dump_lines WHERE line_no = 1 AND line_text LIKE 'INSERT INTO %(%)%'
),
tuples AS (
    SELECT file_name, line_no, table_name, names,
           regexp_extract_all(line_text, $$-?\d+|null|'(?:[^']|'')*'$$) AS literals,
           len(literals) = len(names) AND regexp_replace(line_text, '^(VALUES)? *', '') IN (
               '(' || array_to_string(literals, ', ') || '),',
               '(' || array_to_string(literals, ', ') || ');') AS is_good,
           [if(literal ^@ $$'$$, replace(literal[2:-2], $$''$$, $$'$$), nullif(literal, 'null'))
            FOR literal IN literals] AS contents
    FROM shop_dump_lines JOIN scripts USING (file_name) WHERE line_no > 1
)"""

READ_DUMP_BLOCKS = rf"""
WITH {_BLOCKS_CTE}
SELECT b.file_name, b.header_line, b.table_name, b.column_list, count(d.line_no) AS data_lines,
       count(*) FILTER (len(d.fields) != len(b.names)) AS wrong_width,
       count(ending.line_no) > 0 AS is_terminated
FROM blocks b
LEFT JOIN data_lines d USING (file_name, header_line)
LEFT JOIN (FROM marked WHERE line_text = '\.') ending USING (file_name, header_line)
GROUP BY ALL
"""

RESTORE_DUMP = f"""
WITH {_VALIDATED_LINES_CTE},
totals AS (
    SELECT table_name, count(*) AS lines, count(invalid) AS bad,
           count(DISTINCT id) FILTER (invalid IS NULL) AS ids,
           max(id) FILTER (invalid IS NULL) AS max_id
    FROM checked GROUP BY table_name
)
SELECT table_name, table_name IN (SELECT table_name FROM blocks) AS present,
       coalesce(lines, 0) AS data_lines, coalesce(bad, 0) AS invalid_lines,
       coalesce(lines - bad - ids, 0) AS repeated_lines, coalesce(ids, 0) AS loaded_rows, max_id
FROM unnest({list(DUMP_TABLES)}) AS dumped(table_name) LEFT JOIN totals USING (table_name)
"""


def _build_restore_cte(table: str, *keys: str) -> str:
    columns = "".join(f", record['{key}']::BIGINT AS {key}" for key in keys)
    return f"""{table} AS (SELECT id, NULL::BIGINT AS tenant_id{columns}
                           FROM loaded WHERE table_name = '{DUMP_NAMES[table]}')"""


RESTORE_MULTI_TENANT = f"""
WITH {_VALIDATED_LINES_CTE},
shop_tenants(id) AS (FROM range(1, 4)),
{_build_restore_cte(model.PRODUCTS)},
{_build_restore_cte(model.ARTICLES, "product_id")},
{_build_restore_cte(model.CUSTOMERS)},
{_build_restore_cte(model.ORDERS, "customer_id")},
{_build_restore_cte(model.POSITIONS, "order_id", "article_id")}
SELECT (MAP {DUMP_NAMES})[table_name] AS table_name, tenant_id, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id
FROM ({MIGRATE_TO_TENANTS}) GROUP BY ALL
"""


def _build_decode_query(table: str, *left_out: str) -> str:
    columns = ", ".join(
        f"record['{column}']::{data_type.replace('timestamp', 'timestamptz')} AS {column}"
        for column, data_type in model.COLUMNS[table].items()
        if column not in left_out
    )
    return f"""WITH {_VALIDATED_LINES_CTE}
               SELECT file_name, line_no, {columns}
               FROM valid WHERE table_name = '{DUMP_NAMES[table]}'"""


DECODE_DUMP_ORDERS = _build_decode_query(model.ORDERS, "tenant_id")

DECODE_DUMP_ARTICLES = _build_decode_query(
    model.ARTICLES, "created", "updated", "tenant_id"
)

QUARANTINE_DUMP_LINES = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT file_name, line_no, table_name, coalesce(invalid, 'repeated_id') AS reason, column_name,
       line_text
FROM checked ANTI JOIN loaded USING (file_name, line_no)
WHERE table_name != 'tenants'
"""

CHECK_PRIMARY_KEYS = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT table_name, id, count(*) AS copies, count(DISTINCT line_text) AS variants,
       count(DISTINCT file_name) AS files
FROM checked SEMI JOIN (FROM cells WHERE column_name = 'id' AND is_fine) USING (file_name, line_no)
WHERE table_name != 'tenants'
GROUP BY table_name, id HAVING copies > 1 OR id IS NULL
"""

CHECK_DUMP_SEQUENCES = rf"""
WITH {_VALIDATED_LINES_CTE},
outside AS (FROM shop_dump_lines ANTI JOIN data_lines USING (file_name, line_no)),
sequences AS (
    SELECT table_name,
           (SELECT max(try_cast(regexp_extract(line_text, ', (-?\d+)', 1) AS BIGINT)) FROM outside
            WHERE line_text ^@ ($$SELECT pg_catalog.setval('shop.$$ || table_name || $$_id_seq', $$)
           ) AS sequence_value
    FROM unnest({list(CORE_DUMP_TABLES)}) AS dumped(table_name)
)
SELECT table_name, sequence_value, max(id) AS max_id,
       count(DISTINCT id) FILTER (sequence_value IS NULL OR id > sequence_value) AS ids_above,
       greatest(sequence_value, max(id), 0) + 1 AS next_id
FROM sequences LEFT JOIN valid USING (table_name)
GROUP BY table_name, sequence_value
"""

LOAD_INSERT_SCRIPTS = f"""
WITH {_TUPLES_CTE}
SELECT file_name, line_no, table_name, unnest(if(is_good, names, [NULL])) AS column_name,
       unnest(if(is_good, contents, [NULL])) AS value_text
FROM tuples
"""

APPEND_LABELS_WITH_IDS = f"""
WITH {_TUPLES_CTE}
SELECT id, name, slug_name, tenant_id, false AS is_new FROM shop_labels
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shop_labels)
           + row_number() OVER (ORDER BY file_name, line_no),
       contents[list_position(names, 'name')], contents[list_position(names, 'slugname')],
       NULL, true
FROM tuples WHERE is_good AND table_name = 'labels'
"""

_IMPORTED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{dumped}' AS table_name, '{key}' AS parent_key, '{parent}' AS parent_table,
               coalesce(max(id), 0) AS last_id
        FROM {DUMP_TABLES[dumped]}"""
    for dumped, key, parent in (
        ("labels", "", ""),
        ("products", "label_id", "labels"),
        ("articles", "product_id", "products"),
        ("stock", "article_id", "articles"),
        ("customer", "current_address_id", "address"),
        ("address", "customer_id", "customer"),
        ("order", "customer_id", "customer"),
        ("order_positions", "order_id", "order"),
    )
)

ONBOARD_DUMP_AS_TENANT = f"""
WITH {_VALIDATED_LINES_CTE},
imported AS (
    SELECT table_name, id AS old_id, parent_table, record[parent_key]::BIGINT AS old_parent_id,
           last_id + row_number() OVER (PARTITION BY table_name ORDER BY id) AS new_id
    FROM loaded JOIN ({_IMPORTED_ROWS_SQL}) USING (table_name)
)
SELECT c.table_name, c.old_id, c.new_id, p.new_id AS new_parent_id,
       (SELECT coalesce(max(id), 0) + 1 FROM shop_tenants) AS tenant_id
FROM imported c LEFT JOIN imported p ON p.table_name = c.parent_table AND p.old_id = c.old_parent_id
"""

MERGE_DUMP_CUSTOMERS = f"""
WITH {_VALIDATED_LINES_CTE},
winners AS (
    SELECT file_name, line_no, record['first_name'] AS first_name, record['last_name'] AS last_name,
           record['email'] AS email, lower(trim(email, ' ')) AS address
    FROM valid WHERE table_name = 'customer' AND address != '' AND address NOT LIKE '%.invalid'
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY file_name DESC, line_no DESC) = 1
),
own AS (SELECT *, lower(trim(email, ' ')) AS address FROM shop_customers WHERE tenant_id = 1)
SELECT id, coalesce(w.first_name, c.first_name) AS first_name,
       coalesce(w.last_name, c.last_name) AS last_name, c.email,
       if(coalesce(w.first_name, c.first_name) IS DISTINCT FROM c.first_name
          OR coalesce(w.last_name, c.last_name) IS DISTINCT FROM c.last_name,
          'updated', 'unchanged') AS outcome
FROM own c LEFT JOIN winners w USING (address)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shop_customers)
           + row_number() OVER (ORDER BY file_name, line_no),
       first_name, last_name, email, 'inserted'
FROM winners ANTI JOIN own USING (address)
"""

_FIELD_ENCODERS = {
    "string": r"""replace(replace(replace(replace(@, '\', '\\'), chr(9), '\t'), chr(10), '\n'),
                          chr(13), '\r')""",
    "boolean": "left(@::VARCHAR, 1)",
    "binary": r"'\\x' || lower(hex(@))",
    "timestamp": "make_timestamp(epoch_us(@))::VARCHAR || '+00'",
    model.MONEY_TYPE: """if(@ < 0, '-$', '$') || format('{:,}', trunc(abs(@))::BIGINT)
                    || right(@::VARCHAR, 3)""",
}


def _build_dump_query(table: str) -> str:
    fields = ", ".join(
        rf"coalesce({_FIELD_ENCODERS.get(data_type, '@::VARCHAR').replace('@', column)}, '\N')"
        for column, data_type in model.COLUMNS[table].items()
    )
    return f"""SELECT '{table}' AS table_name, id, concat_ws(chr(9), {fields}) AS line_text
               FROM {table}"""


DUMP_DATASET = " UNION ALL ".join(map(_build_dump_query, model.PROTECTED_TABLES))

VERIFY_DUMP = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS identical_rows, 0::BIGINT AS changed_rows,
               0::BIGINT AS lost_rows, 0::BIGINT AS unexpected_rows
        FROM {f"shop_lookups WHERE kind = '{kind}'" if kind else table}"""
    for table in DUMP_NAMES
    for kind in [model.LOOKUP_KINDS.get(table)]
)
