"""Division and rounding helpers with explicit rounding modes.

Published metrics follow three rounding rules, which differ on ties. Warehouse reports round the
exact quotient half away from zero. The fee rate rounds a scaled double half to even. The run
report rounds the exact binary value of a double half to even.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    format_number,
    lit,
    log,
    rint,
    try_divide,
    when,
)

from cauriflow.functions.columns import ColumnOrName, as_column


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to decimal so that products of counts and amounts cannot overflow."""
    return as_column(value).cast("decimal(19,0)")


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int = 1
) -> Column:
    """Round `dividend * scale / divisor` to an integer, half away from zero.

    Returns null if the divisor is 0. Uses only integer arithmetic, because decimal division adds
    an intermediate rounding step that can turn a value just below a half into a tie.
    """
    numerator = to_wide_decimal(dividend) * scale
    denominator = to_wide_decimal(divisor)
    magnitude = call_function(
        "div", F.abs(numerator) * 2 + F.abs(denominator), F.abs(denominator) * 2
    )
    sign = when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return when(denominator != 0, sign * magnitude)


def truncated_quotient(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Return the integer quotient truncated toward zero, or null if the divisor is 0."""
    denominator = lit(divisor) if isinstance(divisor, int) else as_column(divisor)
    return when(
        denominator != 0, call_function("div", as_column(dividend), denominator)
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as a percentage of `whole`, rounded half away from zero to two decimals."""
    return rounded_quotient(part, whole, scale=10_000) / 100.0


def fee_rate_percent(fee: Column, amount: Column) -> Column:
    """Return the fee as a percentage of the amount, rounded half to even to two decimals.

    Rounding is applied to a scaled double. Keep the two factors of 100 separate: combining them
    changes the least significant bit of some ties.
    """
    return rint(try_divide(fee, amount) * 100 * 100) / 100


def report_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return a percentage, rounding the double's exact binary value half to even to one decimal."""
    return format_number(try_divide(part, whole) * 100, 1).cast("double")


def log_band(value: ColumnOrName, base: float) -> Column:
    """Return the logarithmic bucket index of a positive value, using the given base."""
    return floor(log(float(base), as_column(value)))
