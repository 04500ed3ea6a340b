"""Table schemas, keys and tenant ownership rules for the shop.

Tenant scoping, validation, dumps and the schema report are all driven by these definitions, so
new columns and keys only need to be added here.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY_TYPE = "decimal(19,2)"
MONEY_SUM_TYPE = "decimal(29,2)"
RATE_TYPE = "decimal(9,4)"
RANGE_TYPE = "struct<lower:int,upper:int>"

# Enum values for the gender and category columns, in declaration order.
GENDERS = ("male", "female", "unisex")
CATEGORIES = (
    "Apparel",
    "Footwear",
    "Sportswear",
    "Traditional",
    "Formal Wear",
    "Accessories",
    "Watches & Jewelry",
    "Luggage",
    "Cosmetics",
)
ENUM_VALUES = {"gender": GENDERS, "category": CATEGORIES}

TENANTS = "shop_tenants"
LOOKUPS = "shop_lookups"
COLORS = "shop_colors"
SIZES = "shop_sizes"
LABELS = "shop_labels"
PRODUCTS = "shop_products"
ARTICLES = "shop_articles"
STOCK = "shop_stock"
CUSTOMERS = "shop_customers"
ADDRESSES = "shop_addresses"
ORDERS = "shop_orders"
POSITIONS = "shop_order_positions"
WRITES = "shop_writes"
HANDLED_WRITES = "shop_handled_writes"
DUMP_LINES = "shop_dump_lines"

# In a plain directory, each table is a single Parquet file or a directory of Parquet files.
TABLE_FILE_GLOB = "shop_*.parquet"

SHARED_TABLES = (TENANTS, LOOKUPS)
PROTECTED_TABLES = (
    LABELS,
    PRODUCTS,
    ARTICLES,
    STOCK,
    CUSTOMERS,
    ADDRESSES,
    ORDERS,
    POSITIONS,
)
SHOP_TABLES = SHARED_TABLES + PROTECTED_TABLES
TENANT_COLUMN_TABLES = (LABELS, PRODUCTS, ARTICLES, CUSTOMERS, ORDERS)

_AUDIT_COLUMNS = {"created": "timestamp", "updated": "timestamp"}
_SIZE_RANGE_COLUMNS = {
    "size_us": RANGE_TYPE,
    "size_uk": RANGE_TYPE,
    "size_eu": RANGE_TYPE,
}

COLUMNS: dict[str, dict[str, str]] = {
    TENANTS: {
        "id": "bigint",
        "tenant_key": "string",
        "name": "string",
        "slug": "string",
        "domain_name": "string",
        **_AUDIT_COLUMNS,
        "active": "boolean",
    },
    LOOKUPS: {
        "id": "bigint",
        "kind": "string",
        "name": "string",
        "rgb": "string",
        "gender": "string",
        "category": "string",
        **_SIZE_RANGE_COLUMNS,
    },
    COLORS: {"id": "bigint", "name": "string", "rgb": "string"},
    SIZES: {
        "id": "bigint",
        "gender": "string",
        "category": "string",
        "name": "string",
        **_SIZE_RANGE_COLUMNS,
    },
    LABELS: {
        "id": "bigint",
        "name": "string",
        "slug_name": "string",
        "icon": "binary",
        "tenant_id": "bigint",
    },
    PRODUCTS: {
        "id": "bigint",
        "name": "string",
        "label_id": "bigint",
        "category": "string",
        "gender": "string",
        "currently_active": "boolean",
        **_AUDIT_COLUMNS,
        "tenant_id": "bigint",
    },
    ARTICLES: {
        "id": "bigint",
        "product_id": "bigint",
        "ean": "string",
        "color_id": "bigint",
        "size_id": "bigint",
        "description": "string",
        "original_price": MONEY_TYPE,
        "reduced_price": MONEY_TYPE,
        "tax_rate": RATE_TYPE,
        "discount_in_percent": "int",
        "currently_active": "boolean",
        **_AUDIT_COLUMNS,
        "tenant_id": "bigint",
    },
    STOCK: {
        "id": "bigint",
        "article_id": "bigint",
        "stock_count": "int",
        **_AUDIT_COLUMNS,
    },
    CUSTOMERS: {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "email": "string",
        "date_of_birth": "date",
        "current_address_id": "bigint",
        **_AUDIT_COLUMNS,
        "tenant_id": "bigint",
    },
    ADDRESSES: {
        "id": "bigint",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "address1": "string",
        "address2": "string",
        "city": "string",
        "zip": "string",
        **_AUDIT_COLUMNS,
    },
    ORDERS: {
        "id": "bigint",
        "customer_id": "bigint",
        "order_timestamp": "timestamp",
        "shipping_address_id": "bigint",
        "total": MONEY_TYPE,
        "shipping_cost": MONEY_TYPE,
        **_AUDIT_COLUMNS,
        "tenant_id": "bigint",
    },
    POSITIONS: {
        "id": "bigint",
        "order_id": "bigint",
        "article_id": "bigint",
        "amount": "smallint",
        "price": MONEY_TYPE,
        **_AUDIT_COLUMNS,
    },
    WRITES: {
        "write_id": "bigint",
        "issued_at": "timestamp",
        "session_tenant_id": "bigint",
        "entity": "string",
        "op": "string",
        "customer_id": "bigint",
        "tenant_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "article_id": "bigint",
        "quantity": "int",
        "basket_ref": "string",
    },
    HANDLED_WRITES: {"write_id": "bigint"},
    DUMP_LINES: {"file_name": "string", "line_no": "bigint", "line_text": "string"},
}

# Colors and sizes are separate tables in dumps, but a shop stores them in its lookup table.
LOOKUP_KINDS = {COLORS: "color", SIZES: "size"}

# Lookup kinds used to generate product names. They are not included in dumps.
WORD_LISTS = ("model", "product_type")

REQUIRED_COLUMNS = {
    TENANTS: ("tenant_key", "name", "slug"),
    **{table: ("tenant_id",) for table in TENANT_COLUMN_TABLES},
}


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent.id``; ``kind`` restricts it to one lookup kind."""

    child: str
    column: str
    parent: str
    kind: str | None = None


# Tables whose rows inherit their tenant from the parent row. The other protected tables use
# their own tenant_id. Articles also have a tenant_id, but it does not affect row visibility.
OWNER_FOREIGN_KEYS = {
    ARTICLES: ForeignKey(ARTICLES, "product_id", PRODUCTS),
    STOCK: ForeignKey(STOCK, "article_id", ARTICLES),
    ADDRESSES: ForeignKey(ADDRESSES, "customer_id", CUSTOMERS),
    POSITIONS: ForeignKey(POSITIONS, "order_id", ORDERS),
}

FOREIGN_KEYS = (
    *(ForeignKey(table, "tenant_id", TENANTS) for table in TENANT_COLUMN_TABLES),
    *OWNER_FOREIGN_KEYS.values(),
    ForeignKey(PRODUCTS, "label_id", LABELS),
    ForeignKey(ARTICLES, "color_id", LOOKUPS, kind="color"),
    ForeignKey(ARTICLES, "size_id", LOOKUPS, kind="size"),
    ForeignKey(CUSTOMERS, "current_address_id", ADDRESSES),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    ForeignKey(ORDERS, "shipping_address_id", ADDRESSES),
    ForeignKey(POSITIONS, "article_id", ARTICLES),
)

PROTECTED_FOREIGN_KEYS = tuple(
    key for key in FOREIGN_KEYS if key.parent in PROTECTED_TABLES
)


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a Spark DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in COLUMNS[table].items()
    )
