"""Fixed-size rolling windows implemented as arithmetic over lag columns.

Spark recomputes a sliding-frame aggregate for every row, outside whole-stage codegen. Fetching
previous values with ``lag`` and summing them in a projection gives the same sums in half the
time, and lets several indicators share one window operator.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickerloom.operators.series import WholeSeries

# Above this window size, lag columns exceed codegen limits and window frames are faster.
MAX_LAG_COLUMNS = 64


def get_lag_column_names(column: str, max_lag: int) -> list[str]:
    """Return the column names that ``with_lag_columns`` uses for lags 0 through ``max_lag``."""
    return [f"_{column}_{offset}_back" for offset in range(max_lag + 1)]


def with_lag_columns(
    df: DataFrame, series: WholeSeries, column: str, max_lag: int
) -> DataFrame:
    """Add lags 0 through ``max_lag`` of ``column``, skipping any that already exist.

    Missing values become NaN, which propagates through sums without a null check per term.
    """
    nan = "double('NaN')"
    window = f"PARTITION BY {', '.join(series.keys)} ORDER BY {', '.join(series.order)}"
    current_column, *lag_columns = get_lag_column_names(column, max_lag)
    if current_column not in df.columns:
        df = df.selectExpr(
            "*", f"coalesce(double({column}), {nan}) AS {current_column}"
        )
    existing_columns = set(df.columns)
    lag_exprs = (
        f"lag({current_column}, {offset}, {nan}) OVER ({window}) AS {name}"
        for offset, name in enumerate(lag_columns, 1)
        if name not in existing_columns
    )
    return df.selectExpr("*", *lag_exprs)


def total(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms pairwise to keep the expression tree shallow."""
    if len(terms) == 1:
        return f"({terms[0]})"
    midpoint = len(terms) // 2
    return f"({total(terms[:midpoint])} + {total(terms[midpoint:])})"
