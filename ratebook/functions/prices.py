"""Rules for classifying prices by operating system and purchase model.

The feed has no field for either, so both are inferred from names. The models overlap: one item may
be on-demand and have two savings plans, and the name ``Spot`` matches both on-demand and spot.
Predicates follow SQL null semantics when an input is missing.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, lit, regexp_count, when

from ratebook.schemas.table import DECIMAL

CONSUMPTION = "Consumption"
RESERVATION = "Reservation"
ONE_YEAR = "1 Year"
THREE_YEARS = "3 Years"
VM_SERVICE = "Virtual Machines"
HOURS_PER_YEAR = 8760


def operating_system(product_name: Column) -> Column:
    """Return ``linux``, ``windows`` or null based on the product name's suffix."""
    is_linux = product_name.endswith("Series") | product_name.endswith("Basic")
    return when(is_linux, "linux").when(product_name.endswith("Windows"), "windows")


def token_count(sku_name: Column) -> Column:
    """Count tokens split on runs of ASCII whitespace, including empty leading and trailing ones."""
    return regexp_count(sku_name, lit(r"\s+")) + when(sku_name.isNotNull(), 1)


def is_on_demand(price_type: Column, sku_name: Column, n_tokens: Column) -> Column:
    """Match consumption prices whose SKU name has one token, or two and no ``Spot`` suffix."""
    is_on_demand_name = (n_tokens == 1) | ((n_tokens == 2) & ~sku_name.endswith("Spot"))
    return (price_type == CONSUMPTION) & is_on_demand_name


def is_spot(price_type: Column, sku_name: Column, n_tokens: Column) -> Column:
    """Match consumption prices whose SKU name ends in ``Spot`` or has exactly three tokens."""
    return (price_type == CONSUMPTION) & (sku_name.endswith("Spot") | (n_tokens == 3))


def is_savings_plan(price_type: Column, plan_term: Column, term: str) -> Column:
    """Match consumption prices with a savings plan for the given ``term``."""
    return (price_type == CONSUMPTION) & (plan_term == term)


def is_reservation(price_type: Column, reservation_term: Column, term: str) -> Column:
    """Match reservations for the given ``term``."""
    return (price_type == RESERVATION) & (reservation_term == term)


def plan_price(plans: Column, term: str) -> Column:
    """Return the highest savings plan unit price for ``term``, regardless of array position."""
    return array_max(F.filter(plans, lambda plan: plan["term"] == term)["unitprice"])


def amortize(total: Column, years: int) -> Column:
    """Convert a reservation's total price to an hourly rate over its term, ignoring leap days."""
    return (total / (years * HOURS_PER_YEAR)).cast(DECIMAL)


def hourly_price(price_type: Column, reservation_term: Column, price: Column) -> Column:
    """Return the hourly price, amortizing reservations (null unless the term is 1 or 3 years)."""
    return (
        when(~price_type.eqNullSafe(RESERVATION), price)
        .when(reservation_term == ONE_YEAR, amortize(price, 1))
        .when(reservation_term == THREE_YEARS, amortize(price, 3))
    )


def price_per_unit(price: Column, units: Column) -> Column:
    """Divide a positive price by positive units, rounding half up to ten places; null on overflow.

    Spark already rounds when dividing high-precision decimals. If that result is a tie, double
    rounding can be off by one in the last place, so the remainder is subtracted first in that case
    to make the division exact.
    """
    quotient = price / units
    rounded = quotient.try_cast(DECIMAL)
    truncated = (price - price % (units * lit(Decimal("1e-11")))) / units
    is_tie = rounded - quotient == lit(Decimal("5e-11"))
    return when(is_tie, truncated.try_cast(DECIMAL)).otherwise(rounded)
