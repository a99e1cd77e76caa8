"""Indicator settings, formulas and expressions for the latest values over short arrays of closes.

The array functions are for bounded lookback windows where only the latest value is needed. Use
``operators.indicators`` to compute values for every row of a series. Arrays are ordered oldest first.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def ema_alpha(span: int) -> float:
    """Return the smoothing factor of an exponential moving average (EMA)."""
    return 2 / (span + 1)


@dataclass(frozen=True)
class IndicatorSettings:
    """Indicator parameters. Window lengths are in rows, so calendar gaps are ignored."""

    rsi_length: int = 14
    fast_span: int = 12
    slow_span: int = 26
    signal_span: int = 9
    band_length: int = 20
    band_width: float = 2.0

    @property
    def window_reach(self) -> int:
        """The number of preceding rows needed to compute RSI and Bollinger bands."""
        return max(self.rsi_length, self.band_length - 1)


DEFAULT_SETTINGS = IndicatorSettings()


def relative_strength_index(gains: Column, losses: Column) -> Column:
    """Compute RSI (0 to 100) as gains over total movement; null if there is no movement."""
    return F.try_divide(gains, gains + losses) * 100


def bands(mean: Column, stddev: Column, num_stddevs: float) -> dict[str, Column]:
    """Return the three Bollinger bands, keyed by column name."""
    offset = stddev * num_stddevs
    return {
        "upper_band": mean + offset,
        "middle_band": mean,
        "lower_band": mean - offset,
    }


def array_tail(array_col: Column | str, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.slice(
        array_col, F.greatest(F.size(array_col) - (count - 1), F.lit(1)), count
    )


def latest_rsi(closes_col: str, length: int) -> Column:
    """Compute RSI at the array's last close, treating the first close as a zero change."""
    changes_sql = (
        f"transform(sequence(size({closes_col}) - {length}, size({closes_col}) - 1),"
        f" i -> {closes_col}[i] - {closes_col}[greatest(i - 1, 0)])"
    )
    gains = F.expr(
        f"aggregate({changes_sql}, 0D, (total, change) -> total + greatest(change, 0D))"
    )
    losses = F.expr(
        f"aggregate({changes_sql}, 0D, (total, change) -> total - least(change, 0D))"
    )
    return F.when(F.size(closes_col) >= length, relative_strength_index(gains, losses))


def latest_moments(closes_col: str, length: int) -> Column:
    """Compute the ``mean`` and sample standard ``deviation`` of the last ``length`` closes.

    Returns null if there are too few closes. Values are centred on the last close, which keeps the
    sums small and gives exact results for a constant window.
    """
    last_close = f"element_at({closes_col}, -1)"
    return F.expr(f"""
        CASE WHEN size({closes_col}) >= {length} THEN aggregate(
            transform(slice({closes_col}, -{length}, {length}), price -> price - {last_close}),
            named_struct('plain', 0D, 'squared', 0D),
            (sums, x) -> named_struct('plain', sums.plain + x, 'squared', sums.squared + x * x),
            sums -> named_struct(
                'mean', {last_close} + sums.plain / {length},
                'deviation',
                sqrt((sums.squared - sums.plain * sums.plain / {length}) / {length - 1})))
        END""")


def macd_means(closes_col: str, settings: IndicatorSettings) -> Column:
    """Compute the ``fast``, ``slow`` and ``signal`` EMAs for MACD at the array's last close."""

    def build_state(fast: Column, slow: Column, signal: Column) -> Column:
        return F.struct(fast.alias("fast"), slow.alias("slow"), signal.alias("signal"))

    def update_ema(ema: Column, value: Column, span: int) -> Column:
        alpha = ema_alpha(span)
        return ema * (1 - alpha) + value * alpha

    def update_state(state: Column, close: Column) -> Column:
        fast = update_ema(state["fast"], close, settings.fast_span)
        slow = update_ema(state["slow"], close, settings.slow_span)
        return build_state(
            fast, slow, update_ema(state["signal"], fast - slow, settings.signal_span)
        )

    first_close = F.get(closes_col, 0)
    return F.aggregate(
        F.slice(closes_col, 2, F.size(closes_col)),
        build_state(first_close, first_close, F.lit(0.0)),
        update_state,
    )
