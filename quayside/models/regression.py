"""OLS regression of delivery delay on an order-date stockout flag, a Q3 indicator and log order quantity."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from quayside.functions.frames import aggregate, with_columns, sum_or_zero
from quayside.operators.obt import join_on_daily_key
from quayside.schemas import DAILY_KEY

_FEATURES = ("stockout", "q3", "log_quantity")
_VARIABLES = (*_FEATURES, "delay")

# Features are treated as collinear when the determinant of their correlation matrix falls below this.
_COLLINEARITY_TOLERANCE = 1e-10


def _moment_column_name(first: str, second: str) -> str:
    """Return the name of the column that holds the sum of products of two variables."""
    return "_by_".join(sorted((first, second), key=_VARIABLES.index))


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def _compute_centred_moments(orders: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return one row with the order count, each variable's mean and the centred sums of products.

    Orders are pre-aggregated by daily key before the join. This is lossless, as both flags are constant per key.
    """
    valid_orders = orders.filter("delay_days IS NOT NULL AND quantity > 0").selectExpr(
        "order_date AS date",
        "region",
        "product",
        "quantity",
        "ln(quantity) AS size",
        "DOUBLE(delay_days) AS delay",
    )
    daily_stats = aggregate(
        valid_orders,
        DAILY_KEY,
        n="count(*)",
        x="sum(size)",
        y="sum(delay)",
        xx="sum(size * size)",
        xy="sum(size * delay)",
        yy="sum(delay * delay)",
        smallest="min(quantity)",
        largest="max(quantity)",
    )
    flags = daily_df.filter("stockout_flag IS NOT NULL").selectExpr(
        *DAILY_KEY, "INT(stockout_flag) AS s", "INT(quarter(date) = 3) AS q"
    )
    terms = {
        "stockout": "s * n",
        "q3": "q * n",
        "log_quantity": "x",
        "delay": "y",
        "stockout_by_stockout": "s * n",
        "stockout_by_q3": "s * q * n",
        "stockout_by_log_quantity": "s * x",
        "stockout_by_delay": "s * y",
        "q3_by_q3": "q * n",
        "q3_by_log_quantity": "q * x",
        "q3_by_delay": "q * y",
        "log_quantity_by_log_quantity": "xx",
        "log_quantity_by_delay": "xy",
        "delay_by_delay": "yy",
    }
    sums = aggregate(
        join_on_daily_key(daily_stats, flags, "inner"),
        orders=sum_or_zero("n"),
        sizes_vary="min(smallest) < max(largest)",
        **{name: f"DOUBLE(sum({term}))" for name, term in terms.items()},
    )
    centred_exprs = {
        _moment_column_name(
            first, second
        ): f"{_moment_column_name(first, second)} - {first} * try_divide({second}, orders)"
        for first, second in combinations_with_replacement(_VARIABLES, 2)
    }
    return with_columns(
        sums,
        **centred_exprs,
        **{f"mean_{name}": f"try_divide({name}, orders)" for name in _VARIABLES},
    )


def fit_delay_regression(orders: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return one row with the coefficients in days and R-squared, which are null if there is no unique solution.

    Uses silver orders with a non-null delay, a positive quantity and a known stock level on the order date.
    With only three features, the normal equations are solved in the query using Cramer's rule.
    """
    normal_matrix = [
        [_moment_column_name(row, column) for column in _FEATURES] for row in _FEATURES
    ]
    diagonal_product = " * ".join(_moment_column_name(name, name) for name in _FEATURES)
    is_solvable = f"sizes_vary AND {diagonal_product} > 0 AND {_determinant(normal_matrix)} > {_COLLINEARITY_TOLERANCE!r}D * {diagonal_product}"
    moments = with_columns(
        _compute_centred_moments(orders, daily_df),
        determinant=f"IF({is_solvable}, {_determinant(normal_matrix)}, NULL)",
    )

    def coefficient_expr(name: str) -> str:
        cramer_matrix = [
            [
                _moment_column_name(row, "delay" if column == name else column)
                for column in _FEATURES
            ]
            for row in _FEATURES
        ]
        return f"{_determinant(cramer_matrix)} / determinant"

    fitted = with_columns(
        moments, **{f"{name}_coef": coefficient_expr(name) for name in _FEATURES}
    )
    mean_contribution = " + ".join(f"{name}_coef * mean_{name}" for name in _FEATURES)
    explained_sum_squares = " + ".join(
        f"{name}_coef * {_moment_column_name(name, 'delay')}" for name in _FEATURES
    )
    return fitted.selectExpr(
        "orders",
        f"mean_delay - ({mean_contribution}) AS intercept",
        *(f"{name}_coef" for name in _FEATURES),
        f"try_divide({explained_sum_squares}, delay_by_delay) AS r2",
    )
