"""Monetary amounts, quantities and percentages. Amounts are aggregated as decimals and reported as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import MONEY_TYPE


def parse_amount(amount: Column | str) -> Column:
    """Parse a plain decimal with up to twelve integer digits and two decimal places; return null otherwise."""
    return F.regexp_extract(amount, r"\A-?\d{1,12}(\.\d{1,2})?\z", 0).try_cast(
        MONEY_TYPE
    )


def parse_units(units: Column | str) -> Column:
    """Parse an unsigned quantity of up to six digits; return null otherwise."""
    return F.regexp_extract(units, r"\A\d{1,6}\z", 0).try_cast("int")


def sum_amounts(amount: Column | str) -> Column:
    """Sum decimal amounts exactly and cast the result to double; return null if there are none."""
    return F.sum(amount).cast("double")


def percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half-even to two decimal places; null if `total` is 0.

    Uses integer division so that floating-point error cannot affect rounding ties.
    """
    scaled = count * 10_000
    total = F.nullif(total, F.lit(0))
    basis_points = F.call_function("div", scaled, total)
    should_round_up = 2 * (scaled % total) + basis_points % 2 > total
    return (basis_points + should_round_up.cast("bigint")) / 100
