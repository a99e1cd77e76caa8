"""Column expressions that derive the price, daily change and direction arrow from a polled quote."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numbers import round_half_up

# Quote price fields in priority order.
PRICE_FIELDS = ("current_price", "regular_market_price", "previous_close")


def _is_valid_price(field: str) -> Column:
    return F.expr(f"{field} != 0 AND NOT isnan({field})")


def quoted_price() -> Column:
    """Return the raw value of the first price field that is not null, NaN or 0."""
    return F.coalesce(
        *(F.when(_is_valid_price(field), F.col(field)) for field in PRICE_FIELDS)
    )


def price_source() -> Column:
    """Return the name of the field selected by ``quoted_price``."""
    return F.coalesce(
        *(F.when(_is_valid_price(field), field) for field in PRICE_FIELDS)
    )


def live_price(raw_price: Column) -> Column:
    """Round a quoted price to four decimal places. A price that rounds to 0 is still valid."""
    return round_half_up(raw_price, 4)


def day_change(change_pct: Column | str) -> Column:
    """Round the source's percent change to two decimal places, using 0 for null or NaN."""
    zero = F.lit(0.0)
    return round_half_up(F.nanvl(F.coalesce(change_pct, zero), zero), 2)


def arrow(change: Column) -> Column:
    """Return the up, down or unchanged symbol shown on the price board."""
    return F.when(change > 0, "▲").when(change < 0, "▼").otherwise("─")
