"""Test ``apply_write_log`` against a sequential reference replay. All personal data is synthetic."""

import random

import pytest

from galleria import model, open_snapshot, read_shop
from galleria.plans.writes.replay import apply_write_log
from tests.support import (
    make_records,
    stored,
    tenants,
    collect_sorted_tuples,
    utc,
    write_shop,
)


def replay_write_log(shop_dir):
    """Return (write_id, applied, new_id) for each request, and the final customer emails."""

    def read_column_by_id(table, column):
        return {row["id"]: row[column] for row in stored(shop_dir, table)}

    customer_tenants = read_column_by_id(model.CUSTOMERS, "tenant_id")
    emails = read_column_by_id(model.CUSTOMERS, "email")
    product_tenants = read_column_by_id(model.PRODUCTS, "tenant_id")
    article_products = read_column_by_id(model.ARTICLES, "product_id")
    order_customers = read_column_by_id(model.ORDERS, "customer_id")
    tenant_ids = read_column_by_id(model.TENANTS, "id")
    referenced_customer_ids = {
        *order_customers.values(),
        *read_column_by_id(model.ADDRESSES, "customer_id").values(),
    }
    max_customer_id = max(customer_tenants, default=0)
    max_order_id = max(order_customers, default=0)
    log = {row["write_id"]: row for row in stored(shop_dir, model.WRITES)}.values()
    log, results = sorted(log, key=lambda row: (row["issued_at"], row["write_id"])), []

    for write in log:
        session_tenant_id = write["session_tenant_id"]
        customer_id = write["customer_id"]
        action, lines, new_id = (write["entity"], write["op"]), [write], None
        ok = (
            session_tenant_id is not None
            and customer_tenants.get(customer_id) == session_tenant_id
        )
        if action == ("customer", "insert"):
            if (
                ok := session_tenant_id in tenant_ids
                and write["tenant_id"] == session_tenant_id
            ):
                new_id = max_customer_id = max_customer_id + 1
                customer_tenants[new_id], emails[new_id] = (
                    session_tenant_id,
                    write["email"],
                )
        elif action == ("customer", "update"):
            if (ok := ok and write["tenant_id"] in (None, session_tenant_id)) and write[
                "email"
            ] is not None:
                emails[customer_id] = write["email"]
        elif action == ("customer", "delete"):
            if ok := ok and customer_id not in referenced_customer_ids:
                del customer_tenants[customer_id], emails[customer_id]
        elif action in (("stock", "upsert"), ("stock", "delete")):
            ok = (
                session_tenant_id is not None
                and product_tenants.get(article_products.get(write["article_id"]))
                == session_tenant_id
            )
        elif action[0] == "basket" and (basket_ref := write["basket_ref"]) is not None:
            lines = [
                w
                for w in log
                if (w["entity"], w["basket_ref"]) == ("basket", basket_ref)
            ]
            if write is not lines[-1]:
                continue
            requesters = {
                (line["session_tenant_id"], line["customer_id"]) for line in lines
            }
            if (
                ok := ok
                and len(requesters) == 1
                and all(w["article_id"] in article_products for w in lines)
            ):
                new_id = max_order_id = max_order_id + 1
                referenced_customer_ids.add(customer_id)
        else:
            ok = False
        results += [(line["write_id"], ok, new_id) for line in lines]
    return sorted(results), sorted(emails.items())


@pytest.fixture(scope="module")
def tangled_shop(tmp_path_factory):
    """A shop with many requests for a few customers, half of whom are inserted by the log itself."""
    rng, writes = random.Random(3), []
    for write_id in range(0, 1600, 2):
        entity = rng.choice(["customer"] * 3 + ["basket"])
        write = {
            "write_id": write_id,
            "entity": entity,
            "customer_id": rng.randrange(80),
        }
        write |= {
            "op": rng.choice(["insert", "update", "delete"]),
            "email": str(write_id),
        }
        write |= {
            "session_tenant_id": rng.choice([1, 1, 1, 2]),
            "tenant_id": rng.choice([1, None]),
        }
        write |= {"basket_ref": str(write_id), "article_id": 1}
        for offset in range(rng.choice([1, 2])):
            issued_at = utc(2026, 1, rng.randrange(1, 29))
            writes.append(
                {**write, "write_id": write_id + offset, "issued_at": issued_at}
            )
    customers = make_records("id tenant_id", *((n, 1) for n in range(40)))
    tables = {
        "tenants": tenants(1, 2),
        "articles": make_records("id", (1,)),
        "customers": customers,
    }
    return write_shop(
        tmp_path_factory.mktemp("tangled"), **tables, writes=writes + writes[:50]
    )


def test_messy_log_matches_sequential_replay(spark, messy_shop):
    assert (
        collect_sorted_tuples(apply_write_log(spark, messy_shop))
        == replay_write_log(messy_shop)[0]
    )


def test_dependent_requests_apply_exactly_once_after_interruption(
    spark, tangled_shop, target, stopping_at
):
    with stopping_at("shop_customers.json"):
        apply_write_log(spark, tangled_shop, target)
    expected_results, expected_emails = replay_write_log(tangled_shop)
    assert (
        collect_sorted_tuples(apply_write_log(spark, tangled_shop, target))
        == expected_results
    )
    shop = read_shop(spark, target)
    assert collect_sorted_tuples(shop.customers, "id email") == expected_emails
    assert set(collect_sorted_tuples(shop.orders, "customer_id")) < set(
        collect_sorted_tuples(shop.customers, "id")
    )
    refused_ids = collect_sorted_tuples(
        open_snapshot(spark, target)["refused_requests"], "write_id"
    )
    assert refused_ids == [
        (write_id,) for write_id, applied, _ in expected_results if not applied
    ]
    assert shop[model.HANDLED_WRITES].count() == len(expected_results)
