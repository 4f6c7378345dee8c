"""Range checks and exact decimal means for distances and prices.

Amounts are decimal values stored as doubles. Summing them as doubles makes a rounded mean depend on row
order, so a published figure could change between runs. They are summed as decimals instead, into four
additive columns, so that partial aggregates can be saved and merged later:

- `amounts`: the count of finite values;
- `whole` and `fraction`: their exact sum, to 18 decimal places, split so that neither part can overflow;
- `huge`: the scaled-down floating-point sum of values of magnitude 1e20 or more, which overflow decimal(38,18).
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, pmod, rint, when
from pyspark.sql.types import DecimalType

from tripmill.functions.picks import total
from tripmill.schemas import (
    DISTANCE_RANGE_KM,
    DOUBLE,
    LONG,
    PRICE_RANGE_EUR,
    build_schema,
)

EXACT_SUM_SCHEMA = build_schema(
    amounts=LONG, whole=DecimalType(38, 0), fraction=DecimalType(38, 18), huge=DOUBLE
)

_HUGE_SCALE = 2.0**64
_COUNT_TYPE = "decimal(15,0)"
# Nine trillion amounts below this limit can be summed without overflowing a 64-bit integer.
_MAX_CENTS = 1_000_000


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < float("inf"), col(column))


def valid_distance() -> Column:
    """Return `distance_km`, or null if it is out of range."""
    return when(col("distance_km").between(*DISTANCE_RANGE_KM), col("distance_km"))


def valid_price() -> Column:
    """Return `price_eur`, or null if it is out of range."""
    return when(col("price_eur").between(*PRICE_RANGE_EUR), col("price_eur"))


def split_amount(column: str) -> dict[str, Column]:
    """Split an amount into the two input columns of `exact_sum`.

    `cents` holds amounts below `_MAX_CENTS` with at most two decimals; `unusual` holds any other finite value.
    Integer sums are several times faster, so only the rare `unusual` values use decimal arithmetic.
    """
    cents = rint(col(column) * 100)
    fits_cents = (cents / 100 == col(column)) & (F.abs(cents) < _MAX_CENTS)
    return {
        "cents": when(fits_cents, cents.cast("long")),
        "unusual": when(~fits_cents, finite_or_null(column)),
    }


def exact_sum() -> list[Column]:
    """Return expressions that aggregate the `split_amount` columns into the `EXACT_SUM_SCHEMA` columns."""

    def sum_unusual(sql_expr: str) -> Column:
        return expr(f"coalesce(sum({sql_expr}) FILTER (WHERE unusual IS NOT NULL), 0)")

    decimal_expr = "try_cast(unusual AS decimal(38,18))"
    fast_path_sum = (total("cents").cast("decimal(19,0)") * Decimal("0.01")).cast(
        "decimal(19,2)"
    )
    return [
        (F.count("cents") + F.count("unusual")).alias("amounts"),
        sum_unusual(f"cast(floor({decimal_expr}) AS decimal(28,0))").alias("whole"),
        (
            sum_unusual(f"cast(pmod({decimal_expr}, 1) AS decimal(26,18))")
            + fast_path_sum
        ).alias("fraction"),
        sum_unusual(f"if({decimal_expr} IS NULL, unusual / {_HUGE_SCALE}, 0)").alias(
            "huge"
        ),
    ]


def exact_mean(places: int = 2, half_even: bool = False) -> Column:
    """Compute the mean from a row's `EXACT_SUM_SCHEMA` columns, rounded to `places` decimals (at most six).

    Ties round away from zero, or to even if `half_even` is set. The result is null if `amounts` is zero.
    """
    count = col("amounts").cast(_COUNT_TYPE)
    half_unit = Decimal(5).scaleb(-places - 1)
    carry = pmod(col("whole"), count)
    remainder = carry + col("fraction").cast("decimal(36,18)")

    # Floor the mean to a multiple of `half_unit` so that both divisions are exact. If that leaves a residual,
    # add a small offset so that rounding does not mistake the result for a tie.
    residual = pmod(remainder, count * half_unit)
    rounding_offset = when(residual > 0, half_unit / 2).otherwise(0)
    quotients = ((col("whole") - carry) / count, (remainder - residual) / count)
    approx_mean = sum(
        (quotient.cast("decimal(30,8)") for quotient in quotients), rounding_offset
    )
    mean = (bround if half_even else F.round)(approx_mean, places)
    return when(
        col("amounts") > 0, mean.cast("double") + col("huge") / count * _HUGE_SCALE
    )
