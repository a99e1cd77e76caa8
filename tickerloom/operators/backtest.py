"""Backtesting of the report's trading signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.indicators import DEFAULT_SETTINGS, IndicatorSettings
from tickerloom.functions.numbers import percent_change
from tickerloom.functions.signals import band_side, macd_side, rsi_zone
from tickerloom.operators.history import get_valid_closes
from tickerloom.operators.indicators import with_indicators, with_next_close
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.schemas import CLOSE_COLUMNS


def signal_backtest(
    bars: DataFrame, settings: IndicatorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute buy count, return, maximum drawdown and buy-and-hold return per ticker and strategy.

    A signal enters or exits a fully invested position at the next close, with no transaction costs.
    Equity is tracked as a cumulative sum of log returns, so long histories can be partitioned.
    """

    def run_backtest(rows: DataFrame, series: Series) -> DataFrame:
        rows = series.settled(
            with_indicators(with_next_close(rows, series), series, settings)
        )
        rows = series.with_previous(rows, "side_before", macd_side())
        signals = _build_trade_signals()
        rows = series.settled(
            rows.withColumns(signals).select(*CLOSE_COLUMNS, "next_close", *signals)
        )
        for strategy in signals:
            rows = _with_equity_curve(rows, series, strategy)
        first_close, last_close = (
            agg_fn("close_price", "ts") for agg_fn in (F.min_by, F.max_by)
        )
        return rows.groupBy("ticker").agg(
            F.array(*map(_aggregate_strategy_metrics, signals)).alias("outcomes"),
            percent_change(first_close, last_close).alias("hold_return_pct"),
        )

    results = apply_per_series(get_valid_closes(bars), ["ts"], run_backtest)
    return results.select("ticker", F.inline("outcomes"), "hold_return_pct")


def _build_trade_signals() -> dict[str, Column]:
    """Build a signal column per strategy: true for buy, false for sell, otherwise null."""
    return {
        "rsi": F.nullif(rsi_zone(F.col("rsi")), F.lit("neutral")) == "oversold",
        "macd": F.when(macd_side() != F.col("side_before"), macd_side() > 0),
        "bands": band_side(F.col("close_price")) == "below",
    }


def _with_equity_curve(rows: DataFrame, series: Series, strategy: str) -> DataFrame:
    """Add the strategy's position flag after each close, its log equity and its prior peak."""
    rows = series.settled(
        series.with_previous(rows, f"{strategy}_holds", F.col(strategy))
    )
    log_return = F.when(
        F.col(f"{strategy}_holds"), F.log(F.col("next_close") / F.col("close_price"))
    )
    rows = series.settled(
        series.with_earlier_sum(rows, f"{strategy}_wealth", log_return)
    )
    log_equity = F.col(f"{strategy}_wealth")
    return series.settled(series.with_earlier_max(rows, f"{strategy}_peak", log_equity))


def _aggregate_strategy_metrics(strategy: str) -> Column:
    log_equity = F.col(f"{strategy}_wealth")
    is_entry = F.expr(
        f"{strategy} AND {strategy}_holds IS NOT TRUE AND next_close IS NOT NULL"
    )
    log_drawdown = F.least(F.min(log_equity - F.col(f"{strategy}_peak")), F.lit(0.0))
    return F.struct(
        F.lit(strategy).alias("strategy"),
        F.count_if(is_entry).alias("trades"),
        (F.expm1(F.max_by(log_equity, "ts")) * 100).alias("return_pct"),
        (F.abs(F.expm1(log_drawdown)) * 100).alias("max_drawdown_pct"),
    )
