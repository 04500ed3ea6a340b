"""Column expressions for prices and monetary totals, always using decimal types."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from galleria.model import MONEY_TYPE, MONEY_SUM_TYPE

# Flat shipping cost, tax rate (percent) and maximum discount (percent).
SHIPPING_COST = Decimal("3.90")
TAX_RATE = Decimal("19.0")
MAX_DISCOUNT = 40


def money_sum(amounts: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amounts).cast(MONEY_SUM_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_SUM_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM_TYPE)


def selling_price() -> Column:
    """Return an article's reduced price, falling back to its original price."""
    return F.coalesce("reduced_price", "original_price")


def discounted_price(price: Column, percent: Column) -> Column:
    """Apply an integer percentage discount exactly, then round half to even to the nearest cent."""
    multiplier = (100 - percent).cast("decimal(3,0)") * F.lit(Decimal("0.01"))
    return F.bround(price * multiplier, 2).cast(MONEY_TYPE)


def shipping_cost() -> Column:
    """Return the flat shipping cost, which is never included in an order's total."""
    return F.lit(SHIPPING_COST).cast(MONEY_TYPE)
