"""Exact arithmetic on integer cents."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

FULL_PRICE_BPS = 10_000


def apply_discount(price_cents: Column, discount_bps: Column) -> Column:
    """Apply a discount in basis points, truncating the discount toward zero to whole cents.

    The price is split into quotient and remainder before multiplying to avoid 64-bit overflow.
    """
    scale = lit(FULL_PRICE_BPS)
    quotient_discount = call_function("div", price_cents, scale) * discount_bps
    remainder_discount = call_function("div", price_cents % scale * discount_bps, scale)
    return price_cents - (quotient_discount + remainder_discount)
