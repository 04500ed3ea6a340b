"""A synthetic shop dataset that is small enough to compute expected results by hand.

IDs are non-contiguous, so a modulo of the ID cannot be mistaken for its rank. Order 1 contains
one tenant's articles, orders 2 and 3 mix tenants, order 4 contains only another tenant's
articles, and order 5 has no order lines.
"""

from decimal import Decimal

from tests.support import make_records, tenants, utc

_PRODUCT_TENANTS = {10: 1, 20: 2, 35: 3, 40: 1}
_CUSTOMER_TENANTS = {5: 1, 7: 1, 8: 3, 12: 1, 13: 2}
_PRODUCT_LABELS = {10: 1, 20: 2, 35: 1, 40: None}
_ARTICLE_PRODUCTS = {100: 10, 101: 10, 200: 20, 350: 35, 400: 40}
_ORDERS = {
    1: (5, [100, 101]),
    2: (7, [100, 200]),
    3: (7, [200, 350]),
    4: (8, [400]),
    5: (12, []),
}


def build_tiny_tables(migrated):
    """Return the pre- or post-migration tables as keyword arguments for ``write_shop``."""

    def get_tenant_id(tenant_by_id, row_id):
        return tenant_by_id[row_id] if migrated else None

    prices = {
        article: Decimal(product) for article, product in _ARTICLE_PRODUCTS.items()
    }
    order_lines = [
        (order, article)
        for order, (_, articles) in _ORDERS.items()
        for article in articles
    ]
    return {
        "tenants": tenants(1, 2, 3),
        "labels": make_records("id name tenant_id", (1, "First", 1), (2, "Second", 1)),
        "products": [
            {"id": n, "name": f"Coat {n}", "label_id": label}
            | {"category": "Apparel", "tenant_id": get_tenant_id(_PRODUCT_TENANTS, n)}
            for n, label in _PRODUCT_LABELS.items()
        ],
        "articles": [
            {"id": n, "product_id": product, "original_price": prices[n]}
            | {
                "currently_active": True,
                "tenant_id": get_tenant_id(_PRODUCT_TENANTS, product),
            }
            for n, product in _ARTICLE_PRODUCTS.items()
        ],
        "stock": [
            {"id": n, "article_id": n, "stock_count": 5} for n in _ARTICLE_PRODUCTS
        ],
        "customers": [
            {
                "id": n,
                "first_name": "Kim",
                "last_name": f"No. {n}",
                "email": f"{n}@mail.example",
            }
            | {
                "current_address_id": n,
                "tenant_id": get_tenant_id(_CUSTOMER_TENANTS, n),
            }
            for n in _CUSTOMER_TENANTS
        ],
        "addresses": [{"id": n, "customer_id": n} for n in _CUSTOMER_TENANTS],
        "orders": [
            {"id": n, "customer_id": customer, "shipping_address_id": customer}
            | {
                "order_timestamp": utc(2025, 1, n),
                "total": sum(map(prices.get, articles)) or None,
            }
            | {"tenant_id": get_tenant_id(_CUSTOMER_TENANTS, customer)}
            for n, (customer, articles) in _ORDERS.items()
        ],
        "order_positions": [
            {
                "id": n,
                "order_id": order,
                "article_id": article,
                "price": prices[article],
            }
            for n, (order, article) in enumerate(order_lines, 1)
        ],
    }
