"""Generate a small random shop dataset with frequent data quality issues.

All data is synthetic, including the people, their emails and the deliberately corrupted
dump lines. Values are sampled from short lists so that ties, duplicates and collisions are common.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from galleria import model
from galleria.sources.dump_layout import DUMP_TABLES, get_column_aliases
from tests.support import make_dump_lines, tenants, utc

_TEXTS = [
    "Ada",
    "ada ",
    " ADA",
    "Émile",
    "émile",
    "Bo",
    "",
    " ",
    "a\tb\nc\r",
    "\\N",
    "\\\\t\\",
]
_TEXTS += ["～", "\U0001f600", "é", "it's", "line end"]
_EMAILS = [
    f"{name}@mail.example" for name in ("a", "A", " a", "b", "Ü", "ü", *"cdefghijk")
]
_EMAILS += ["", " ", "none@x.invalid", "NONE@X.INVALID "]
_PRICES = [
    "0.00",
    "0.05",
    "0.10",
    "0.15",
    "3.90",
    "10.00",
    "13.90",
    "-5.00",
    "1234.50",
    "20.00",
]
_TIMESTAMPS = [
    start + timedelta(microseconds=offset)
    for start in (
        utc(2024, 2, 29, 23, 55),
        utc(2025, 10, 3),
        utc(2026, 1, 1),
        utc(2025, 6, 30, 12),
    )
    for offset in (
        -1,
        0,
        250_000,
        600_000_000,
        600_000_001,
        3_600_000_000,
        86_400_000_001,
    )
]

_VALUES_BY_COLUMN = {
    "gender": [*model.GENDERS * 3, "Male", ""],
    "category": ["Apparel"] * 4
    + ["Footwear", "Watches & Jewelry", "apparel", " Luggage"],
    "kind": ["color", "color", "size", "size", "size", "model", "product_type"],
    "email": _EMAILS,
    "zip": ["01", "01 ", "A1", "a1", ""],
    "address1": ["Elm 1", "elm 1 ", "Oak 2", ""],
    "tenant_id": [1, 1, 1, 2, 2, 3, 3, 7, 99, None, None, None],
    "discount_in_percent": [0, 1, 10, 30, 40, 41, -2_147_483_648],
    "string": _TEXTS,
    "binary": [b"", b"\x00\xff\\", b"icon"],
    "boolean": [True, False],
    "int": [0, 1, 2, 7, -3],
    "smallint": [1, 1, 1, 2, -1],
    "date": [date(1984, 2, 29), date(1969, 12, 31), date(1600, 1, 1)],
    "timestamp": [*_TIMESTAMPS, utc(1969, 12, 31, 23, 59, 59, 999_999)],
    model.MONEY_TYPE: [Decimal(price) for price in _PRICES],
    model.RATE_TYPE: [Decimal("19"), Decimal("0"), Decimal("-0.0001")],
    model.RANGE_TYPE: [
        {"lower": low, "upper": high} for low in (None, 4, 9) for high in (None, 4)
    ],
}

# Maps each data type to its (valid, invalid) COPY field values.
_COPY_FIELDS_BY_TYPE = {
    "string": (
        ["Ada", "", " x ", r"a\tb\nc\r", r"\\N", r"\\\t", r"\q", "end\\", "Ü"],
        [],
    ),
    "bigint": (
        [*map(str, range(1, 25)), "007", "-2"],
        ["", "+1", "1.0", " 1", "9" * 19, "٣"],
    ),
    "int": (["0", "-7", "2147483647"], ["2147483648", "1e3", "x"]),
    "smallint": (["1", "-32768"], ["32768", ""]),
    "boolean": (["t", "f"], ["T", "true", ""]),
    "date": (
        ["1984-02-29", "1900-01-01"],
        ["1900-02-29", "1984-2-29", "0000-01-01", "today"],
    ),
    "binary": ([r"\\x", r"\\x00fF"], [r"\\x0", r"\x00", r"\\xzz", ""]),
    "timestamp": (
        [
            "2025-03-04 05:06:07.25+01",
            "2025-12-31 23:59:59-08",
            "1969-01-01 00:00:00.000001+05:30",
        ],
        ["2025-02-30 10:00:00+01", "2025-03-04 24:00:00+00", "2025-03-04 05:06:07"]
        + [
            "2025-03-04 05:06:60+00",
            "2025-03-04 05:06:07.1234567+00",
            "2025-03-04T05:06:07+00",
        ],
    ),
    model.MONEY_TYPE: (
        ["$1,234.50", "-$5.00", "$1234.50", "$0.00", "$99,999,999,999,999,999.99"],
        ["$1.5", "5.00", "$-5.00", "$", "$100000000000000000.00", "$12,34.00"],
    ),
    model.RATE_TYPE: (["19.0", "7", "-0.0001"], ["19,0", "100000", ".5", "19."]),
    model.RANGE_TYPE: (
        ["[32,36)", "[9,4)", "[,5)", "[,)"],
        ["[1,2]", "empty", "[1,2147483648)"],
    ),
}

_ROW_COUNTS = {
    model.LOOKUPS: 30,
    model.LABELS: 12,
    model.PRODUCTS: 40,
    model.ARTICLES: 60,
    model.STOCK: 60,
    model.CUSTOMERS: 120,
    model.ADDRESSES: 120,
    model.ORDERS: 250,
    model.POSITIONS: 900,
}


def generate_messy_tables(seed):
    """Generate shop tables with dirty data, as keyword arguments for ``write_shop``."""
    rng = random.Random(seed)
    ids = {
        table: rng.sample([*range(-3, 2 * row_count), 2**40], row_count)
        for table, row_count in _ROW_COUNTS.items()
    }
    tables = {
        table: [_generate_row(rng, table, ids, id=n) for n in ids[table]]
        for table in _ROW_COUNTS
    }
    _add_duplicate_orders(rng, tables)
    tables[model.TENANTS] = tenants(7, 1, 2, 3, 12)
    tables[model.WRITES] = _generate_writes(rng, ids)
    tables[model.DUMP_LINES] = make_dump_lines(
        {**_generate_copy_files(rng), **_INSERT_SCRIPTS}
    )
    rng.shuffle(tables[model.DUMP_LINES])
    return {table.removeprefix("shop_"): rows for table, rows in tables.items()}


def _generate_row(rng, table, ids, **overrides):
    parent_tables = {
        fk.column: fk.parent for fk in model.FOREIGN_KEYS if fk.parent in ids
    }

    def generate_value(column, data_type):
        if rng.random() < 0.08:
            return None
        if column in parent_tables:
            parent_ids = ids[parent_tables[column]]
            return rng.choice(
                rng.choices([parent_ids, parent_ids[:3], [-99]], [12, 6, 1])[0]
            )
        return rng.choice(_VALUES_BY_COLUMN.get(column) or _VALUES_BY_COLUMN[data_type])

    columns = model.COLUMNS[table].items()
    return {
        name: overrides[name] if name in overrides else generate_value(name, data_type)
        for name, data_type in columns
    }


def _add_duplicate_orders(rng, tables):
    orders = tables[model.ORDERS]
    positions = tables[model.POSITIONS]
    for duplicate_id, order in enumerate(rng.choices(orders[3:40], k=40), 10_000):
        delay = timedelta(seconds=rng.choice([0, 5, 600, 601]))
        timestamp = order["order_timestamp"] and order["order_timestamp"] + delay
        orders.append({**order, "id": duplicate_id, "order_timestamp": timestamp})
        lines = [line for line in positions if line["order_id"] == order["id"]]
        for line_index, line in enumerate(lines + lines[: rng.random() < 0.2]):
            positions.append(
                {
                    **line,
                    "id": duplicate_id * 100 + line_index,
                    "order_id": duplicate_id,
                }
            )


def _generate_writes(rng, ids):
    operations = [
        ("customer", op) for op in ("insert", "update", "update", "update", "delete")
    ]
    operations += [
        ("stock", "upsert"),
        ("stock", "upsert"),
        ("stock", "delete"),
        ("stock", "count"),
    ]
    writes = []
    for write_id in range(0, 6_000, 10):
        entity, op = rng.choice(
            [*operations, ("basket", "insert"), ("basket", "insert"), ("x", "y")]
        )
        session_tenant_id = rng.choice([1, 1, 1, 2, 3, 99, None])
        request = {
            "entity": entity,
            "op": op,
            "session_tenant_id": session_tenant_id,
            "tenant_id": rng.choice(
                [None, None, session_tenant_id, session_tenant_id, 2]
            ),
            "issued_at": rng.choice(_TIMESTAMPS),
            "basket_ref": rng.choice([f"b{write_id}"] * 8 + ["shared", None]),
        }
        first_write = _generate_row(
            rng, model.WRITES, ids, write_id=write_id, **request
        )
        writes += [first_write] * rng.choice([1, 1, 1, 2, 3])
        for offset in range(1, rng.choice([1, 1, 2, 4])):
            request["customer_id"] = first_write["customer_id"]
            writes.append(
                _generate_row(
                    rng, model.WRITES, ids, write_id=write_id + offset, **request
                )
            )
    rng.shuffle(writes)
    return writes


def _generate_copy_files(rng):
    files = {
        name: ["-- export", "stray\tline", "\\."] for name in ("a", "B", "é/～", "é/😀")
    }
    for dump_table, table in [*DUMP_TABLES.items()] * 3:
        columns = [column for column in model.COLUMNS[table] if rng.random() < 0.93] + [
            "extra"
        ]
        rng.shuffle(columns)
        column_list = ", ".join(
            rng.choice(get_column_aliases(table, column)) for column in columns
        )
        table_identifier = rng.choice(
            [f"shop.{dump_table}", f'shop."{dump_table}"', dump_table]
        )
        setval = f"SELECT pg_catalog.setval('shop.{dump_table}_id_seq', {rng.randint(-1, 30)}, true);"
        lines = files[rng.choice(list(files))]
        lines.append(f"COPY {table_identifier} ({column_list}) FROM stdin;")
        for _ in range(rng.choice([0, 15, 25])):
            fields = [
                _generate_copy_field(rng, column, model.COLUMNS[table].get(column))
                for column in columns
            ]
            line = "\t".join(fields)
            lines += rng.choices(
                [[line], [line, line], [line + "\t"], [""]], [30, 1, 1, 1]
            )[0]
        lines += rng.choices(
            [["\\.", setval], ["\\.", "\\."], [setval], []], [6, 1, 1, 1]
        )[0]
    files["others"] = [
        "COPY public.notes  FROM stdin;",
        "1",
        "\\.",
        "COPY shop.stock FROM stdin;",
    ]
    files["others"] += ["1\t2\t3", "COPY shop.labels () FROM stdin;"]
    return files


def _generate_copy_field(rng, column, data_type):
    valid_values, invalid_values = _COPY_FIELDS_BY_TYPE[data_type or "string"]
    if column == "email":
        valid_values = _EMAILS + [
            "new@mail.example",
            "NEW@mail.example",
            "other@mail.example",
        ]
    return rng.choice(
        rng.choices(
            [valid_values, invalid_values or valid_values, ["\\N"]], [24, 1, 2]
        )[0]
    )


_INSERT_SCRIPTS = {
    "seed/labels_b": [
        "INSERT INTO shop.labels (name, slugname)",
        "VALUES ('O''Neil', 'a, b'),",
        "       ('(null)', null),",
        "       ('', ''''),",
        "       ('open, 'x'),",
        "       ('one'),",
        "       ('a', 'b', 'c'),",
        "       ('a','b'),",
        "       ('a', NULL),",
        "",
        "       (-12, 'back\\slash\\'),",
        "       ('O''Neil', 'a, b');",
    ],
    "seed/labels_A": [
        "INSERT INTO shop.labels (slugname, name)",
        "VALUES ('s', ' Ü ');",
    ],
    "seed/customer": [
        "INSERT INTO shop.customer (id, firstname, dateofbirth)",
        "VALUES (5, 'Ada', '1984-02-29'),",
        "       (5, 'Again', null),",
        "       (6, 'Bo', '1985-02-29'),",
        "       (null, 'Cy', null),",
        "       (007, '), (', null)",
        "       (8, 'Di', null);",
    ],
    "seed/not_a_script": [
        "-- header",
        "INSERT INTO shop.labels (name)",
        "VALUES ('x');",
    ],
}
