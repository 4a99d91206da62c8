"""SQL expressions for the package-wide rounding rule: round half away from zero.

Integer ratios are scaled *before* the division. A true half is then represented exactly as
``k + 0.5`` in binary, so results never depend on Spark's summation order.
A zero or null denominator gives null.
"""

from __future__ import annotations

# Allows for floating-point summation error: a value this close to a half or a bin edge is treated as equal to it.
TOLERANCE = 1e-12


def _round_to_bigint(expr: str, tolerance: float = 0.0) -> str:
    return f"CAST({expr} + signum({expr}) * {0.5 + tolerance!r}D AS BIGINT)"


def integer_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two integers, rounded to a BIGINT."""
    return _round_to_bigint(f"try_divide({numerator}, {denominator})")


def ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL for the ratio of two integers, rounded to ``digits`` decimal places."""
    return f"({integer_ratio(f'({numerator}) * 1e{digits}', denominator)} / 1e{digits})"


def percent(part: str, total: str, digits: int) -> str:
    """Return SQL for ``part`` as a percentage of ``total``."""
    return ratio(f"({part}) * 1e2", total, digits)


def mean(expr: str, digits: int) -> str:
    """Return a SQL aggregate for the mean of the integer ``expr``, ignoring nulls."""
    return ratio(f"sum({expr})", f"count({expr})", digits)


def integer_mean(expr: str) -> str:
    """Return a SQL aggregate for the mean of the integer ``expr`` as a BIGINT, ignoring nulls."""
    return integer_ratio(f"sum({expr})", f"count({expr})")


def mean_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return a SQL aggregate for the unweighted mean of per-row ratios, ignoring nulls and zero denominators.

    Integer and fractional parts are summed separately, so a large outlier cannot cause precision loss
    in the digit that determines the rounding.
    """
    divisor = f"IF({denominator} = 0, NULL, {denominator})"
    count = f"count({numerator} div {divisor})"
    integer_sum = f"sum({numerator} div {divisor})"
    fraction_sum = f"sum({numerator} % {divisor} / {divisor})"
    sign = f"IF({integer_sum} + {fraction_sum} < 0, -1, 1)"
    remainder = f"({integer_sum} % {count} + {fraction_sum}) / {count} * 1e{digits}"
    rounded_remainder = (
        f"{sign} * floor({sign} * {remainder} + {0.5 + TOLERANCE * 10**digits!r}D)"
    )
    return f"((({integer_sum} div {count}) * {10**digits} + {rounded_remainder}) / 1e{digits})"


def percent_of_rows(condition: str, digits: int) -> str:
    """Return a SQL aggregate for the percentage of all rows where ``condition`` is true; null counts as false."""
    return percent(f"count_if({condition})", "count(*)", digits)


def percent_of_non_null(condition: str, digits: int) -> str:
    """Return a SQL aggregate for the percentage of rows where ``condition`` is true, excluding nulls."""
    return percent(f"count_if({condition})", f"count({condition})", digits)


def rounded(expr: str, digits: int) -> str:
    """Return SQL that rounds the floating-point ``expr`` to ``digits`` decimal places."""
    return f"({_round_to_bigint(f'({expr}) * 1e{digits}', TOLERANCE * 10**digits)} / 1e{digits})"


def to_scaled_integer(expr: str, digits: int) -> str:
    """Return SQL that converts an already rounded ``expr`` to a fixed-point integer, so that it sums exactly."""
    return f"CAST(rint(({expr}) * 1e{digits}) AS BIGINT)"
