"""Build complete test and demo shops from seed scripts or by sampling an existing shop."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.draws import DEFAULT_SEED
from galleria.operators.frames import literal_dataframe, aliased_columns
from galleria.operators.joins import attach
from galleria.operators.sampling import stratified_sample
from galleria.plans.dumps.seeds import write_seeded_tables
from galleria.plans.generation.catalog import write_catalog
from galleria.plans.generation.keys import resolve_ids
from galleria.plans.generation.orders import END_TIME, write_orders
from galleria.plans.quality.constraints import check_foreign_keys
from galleria.shop import Source, read_shop
from galleria.sources.insert_scripts import read_tuples
from galleria.sources.scratch import materialize
from galleria.sources.text_lines import Dump, resolve_dump_location, read_dump_lines

_PRODUCTS_PER_CUSTOMER = 1
_ORDERS_PER_CUSTOMER = 2


def build_sample_shop(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dump: Dump | None = None,
    seed: int = DEFAULT_SEED,
    end_time: datetime = END_TIME,
) -> DataFrame:
    """Build a single-tenant shop using only seed scripts and the source's lookup tables.

    Labels, customers and addresses come from the INSERT scripts in ``dump``. One product and two
    orders are generated per customer. Returns each table's row count and number of dangling
    foreign keys, which can only originate in the seed scripts.
    """
    source_shop = read_shop(spark, source)
    dump = source_shop.dump if dump is None else dump
    shop = source_shop.only([model.LOOKUPS])
    location = resolve_dump_location(spark, dump)
    settings = {"seed": seed, "end_time": end_time}
    with shop.next_version(
        target, "build_sample_shop", location, **settings
    ) as snapshot:
        tuples = read_tuples(
            read_dump_lines(spark, dump), ["labels", "customer", "address"]
        )
        shop = shop.replace(write_seeded_tables(snapshot, materialize(tuples)))
        customer_count = snapshot.figures(model.CUSTOMERS)["rows"]
        product_ids = resolve_ids(
            shop, model.PRODUCTS, customer_count * _PRODUCTS_PER_CUSTOMER
        )
        order_ids = resolve_ids(
            shop, model.ORDERS, customer_count * _ORDERS_PER_CUSTOMER
        )
        shop = write_catalog(snapshot, shop, product_ids, seed)
        shop = write_orders(snapshot, shop, order_ids, seed, end_time)
        fk_violations = snapshot.write(
            "dangling_references", check_foreign_keys(spark, shop)
        )

    row_counts = (
        (table, snapshot.figures(table)["rows"]) for table in model.PROTECTED_TABLES
    )
    row_counts_df = literal_dataframe(
        spark, row_counts, "table_name string, row_count bigint"
    )
    fk_violations = fk_violations.groupBy("table_name").agg(
        F.count("*").alias("dangling_references")
    )
    return row_counts_df.join(fk_violations, "table_name", "left").fillna(0)


def sample_customers_per_tenant(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    one_in: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish a shop with a ``1 / one_in`` sample of each tenant's customers, rounded up.

    Sampled customers keep all their addresses, orders and order lines, and the catalog is kept
    in full. Returns each sampled customer with their address, order and order line counts.
    """
    shop = read_shop(spark, source)

    def filter_by_parents(parents: DataFrame, table: str, join_key: str) -> DataFrame:
        return attach(shop[table], join_key, parents, "left_semi").select(
            *shop[table].columns
        )

    def sample_customers() -> DataFrame:
        ids = shop.customers.select("id", "tenant_id")
        sampled_ids = stratified_sample(ids, "tenant_id", "id", one_in, seed)
        return filter_by_parents(materialize(sampled_ids), model.CUSTOMERS, "id")

    settings = {"one_in": one_in, "seed": seed}
    with shop.next_version(
        target, "sample_customers_per_tenant", **settings
    ) as snapshot:
        customers = snapshot.write(model.CUSTOMERS, sample_customers)
        addresses, orders = snapshot.write_all(
            {
                table: filter_by_parents(customers, table, "customer_id")
                for table in (model.ADDRESSES, model.ORDERS)
            }
        ).values()
        lines = snapshot.write(
            model.POSITIONS, filter_by_parents(orders, model.POSITIONS, "order_id")
        )

    order_counts = (
        orders.join(
            lines.groupBy(*aliased_columns(id="order_id")).count(), "id", "left"
        )
        .groupBy("customer_id")
        .agg(*aliased_columns(order_rows=F.count("*"), position_rows=F.sum("count")))
    )
    address_counts = addresses.groupBy("customer_id").agg(
        F.count("*").alias("address_rows")
    )
    return (
        customers.select(*aliased_columns(customer_id="id"), "tenant_id")
        .join(address_counts, "customer_id", "left")
        .join(order_counts, "customer_id", "left")
        .fillna(0, ["address_rows", "order_rows", "position_rows"])
    )
