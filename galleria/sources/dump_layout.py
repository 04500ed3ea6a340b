"""Table and column name mappings between dumps and the shop schema."""

from __future__ import annotations

from collections.abc import Mapping

from galleria import model
from galleria.functions.copy_text import type_code

DEFAULT_SCHEMA = "shop"

DUMP_TABLES = {
    "colors": model.COLORS,
    "sizes": model.SIZES,
    "labels": model.LABELS,
    "products": model.PRODUCTS,
    "articles": model.ARTICLES,
    "stock": model.STOCK,
    "customer": model.CUSTOMERS,
    "address": model.ADDRESSES,
    "order": model.ORDERS,
    "order_positions": model.POSITIONS,
    "tenants": model.TENANTS,
}
DUMP_NAMES = {table: dump_name for dump_name, table in DUMP_TABLES.items()}

# Tables present in every dump. Only multi-tenant dumps also include tenants.
CORE_DUMP_TABLES = tuple(
    dump_name for dump_name in DUMP_TABLES if dump_name != "tenants"
)

# A column's dump name is its name without underscores, except for these overrides. The first
# alias is used when writing.
_COLUMN_ALIASES = {
    (model.SIZES, "name"): ("size",),
    (model.SIZES, "size_us"): ("size_us",),
    (model.SIZES, "size_uk"): ("size_uk",),
    (model.SIZES, "size_eu"): ("size_eu",),
    (model.ARTICLES, "size_id"): ("sizeid", "size"),
    (model.STOCK, "stock_count"): ("count", "stockcount"),
    (model.ORDERS, "customer_id"): ("customerid", "customer"),
}

# Source database names of the multi-tenancy columns. Dumps may use these names too.
_TENANCY_COLUMN_NAMES = {
    "tenant_id": "tenant_id",
    "tenant_key": "key",
    "domain_name": "domain",
}

# Matches an optionally qualified or quoted table name and captures its last component.
TABLE_NAME_PATTERN = r'(?:(?:"[^"]*"|[^\s".(]+)\.)*("[^"]*"|[^\s(]+)'


def get_column_aliases(table: str, column: str) -> tuple[str, ...]:
    """Return the names a column may have in a dump."""
    aliases = _COLUMN_ALIASES.get((table, column), (column.replace("_", ""),))
    return (
        (*aliases, _TENANCY_COLUMN_NAMES[column])
        if column in _TENANCY_COLUMN_NAMES
        else aliases
    )


def get_source_column_name(table: str, column: str) -> str:
    """Return a column's name in the dump's source database."""
    return _TENANCY_COLUMN_NAMES.get(column, get_column_aliases(table, column)[0])


def header_names_sql(column_list: str) -> str:
    """Build SQL that splits a header's column list into an array of names, as written."""
    names_sql = rf"split(trim({column_list}), r'\s*,\s*')"
    return f"if(trim({column_list}) != '', {names_sql}, array())"


def header_layout_sql(table_name: str, column_list: str) -> list[str]:
    """Build the SQL expressions that describe a header's column layout.

    ``types`` holds the type code of each header column; unknown columns are treated as text.
    ``places`` holds each declared column's 1-based position in the header, or 0 if omitted.
    """
    columns_by_alias = {
        f"{dump_name}.{alias}": (ordinal, type_code(data_type))
        for dump_name, table in DUMP_TABLES.items()
        for ordinal, (column, data_type) in enumerate(model.COLUMNS[table].items(), 1)
        for alias in get_column_aliases(table, column)
    }
    max_columns = max(ordinal for ordinal, _ in columns_by_alias.values())

    def map_header_columns(mapping: Mapping[str, int]) -> str:
        entries = ", ".join(f"'{key}', {value}" for key, value in mapping.items())
        key = f"""{table_name} || '.' || replace(name, '"', '')"""
        return f"transform({header_names_sql(column_list)}, name -> nvl(map({entries})[{key}], 0))"

    types_sql = map_header_columns(
        {key: code for key, (_, code) in columns_by_alias.items()}
    )
    ordinals_sql = map_header_columns(
        {key: ordinal for key, (ordinal, _) in columns_by_alias.items()}
    )
    return [
        f"CAST({types_sql} AS array<tinyint>) AS types",
        f"transform(sequence(1, {max_columns}), n -> int(array_position({ordinals_sql}, n))) AS places",
    ]
