"""Post-migration cleanup of cross-tenant references in order lines and products."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import aliased_columns, union_tables
from galleria.operators.joins import attach
from galleria.operators.ordering import add_row_numbers
from galleria.plans.tenancy.scoping import with_owner
from galleria.shop import Shop, Source, read_shop

# The foreign key chain from an order line up through the catalog tables.
_CATALOG_KEYS = (
    model.ForeignKey(model.POSITIONS, "article_id", model.ARTICLES),
    model.ForeignKey(model.ARTICLES, "product_id", model.PRODUCTS),
    model.ForeignKey(model.PRODUCTS, "label_id", model.LABELS),
)


def copy_shared_goods(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Give each tenant a copy of the articles, products and labels it references but doesn't own.

    After a migration, many order lines reference another tenant's article and many products
    another tenant's label, so tenant-scoped reports drop them. This copies each referenced row
    once per tenant that needs it and remaps that tenant's foreign keys to the copy. Copied items
    are inactive and have no stock, as they exist only to preserve order history. Articles also
    inherit their product's tenant_id.

    Returns one row per copy, with its tenant, old and new id, and number of referencing rows.
    """
    shop = read_shop(spark, source)
    tables, copies = {}, {}
    with shop.next_version(target, "copy_shared_goods") as snapshot:
        df = with_owner(shop, model.POSITIONS)
        for key in _CATALOG_KEYS:
            id_mapping = snapshot.write(
                f"copies_of_{key.parent}", partial(_find_required_copies, shop, key, df)
            )
            tables[key.child], copies[key.parent] = (
                _remap_foreign_key(id_mapping, key, df),
                id_mapping,
            )
            df = _append_copies(shop, key.parent, id_mapping)
        tables[model.LABELS] = df
        article_tenant_id = F.coalesce("owner_id", "tenant_id")
        tables[model.ARTICLES] = tables[model.ARTICLES].withColumn(
            "tenant_id", article_tenant_id
        )
        snapshot.write_all(
            {name: tables[name].select(*model.COLUMNS[name]) for name in tables}
        )
    return union_tables(
        copies,
        *aliased_columns(tenant_id="owner_id", old_id="id"),
        "new_id",
        "referring_rows",
    )


def _find_required_copies(
    shop: Shop, key: model.ForeignKey, children: DataFrame
) -> DataFrame:
    """Allocate a ``new_id`` per parent ``id`` and ``owner_id`` that references but doesn't own it."""
    parents = with_owner(shop, key.parent)
    if owner_key := model.OWNER_FOREIGN_KEYS.get(key.parent):
        # Skip articles without a product: they can't have an owner, so copying them wouldn't help.
        parents = attach(parents, owner_key.column, shop[owner_key.parent], "left_semi")
    references = (
        children.filter("owner_id IS NOT NULL")
        .groupBy("owner_id", *aliased_columns(id=key.column))
        .agg(F.count("*").alias("referring_rows"))
    )
    references = attach(references, "id", parents, "inner", holder_id="owner_id")
    cross_tenant_refs = references.filter("NOT holder_id <=> owner_id").drop(
        "holder_id"
    )
    return add_row_numbers(
        cross_tenant_refs, ["id", "owner_id"], "new_id", shop.last_id(key.parent)
    )


def _remap_foreign_key(
    id_mapping: DataFrame, key: model.ForeignKey, children: DataFrame
) -> DataFrame:
    lookup = id_mapping.select(
        *aliased_columns(**{key.column: "id"}), "owner_id", "new_id"
    )
    joined = children.join(lookup, [key.column, "owner_id"], "left")
    return joined.withColumn(key.column, F.coalesce("new_id", key.column))


def _append_copies(shop: Shop, table: str, id_mapping: DataFrame) -> DataFrame:
    """Return the union of a table's original and copied rows, each with its ``owner_id``."""
    originals = with_owner(shop, table)
    copied = (
        shop[table]
        .join(id_mapping, "id")
        .withColumns(
            {
                "id": F.col("new_id"),
                "tenant_id": F.col("owner_id"),
                "currently_active": F.lit(False),
            }
        )
    )
    return originals.unionByName(copied.select(*originals.columns))
