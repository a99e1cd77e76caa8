"""Column expressions that format a ticker's metrics as report lines.

The currency is only a symbol prefixed to prices; no conversion is applied.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.numbers import format_decimal
from tickerloom.functions.text import format_template, pad_left, pad_right
from tickerloom.schemas import BAND_COLUMNS

# Report line templates and the emoji for each sentiment label.
PRICE_LINE_TEMPLATE = "{ticker}  {currency}{price}  {arrow} {change}%"
NO_PRICE_LINE_TEMPLATE = "{ticker}  N/A"
SENTIMENT_LINE_TEMPLATE = "• {ticker}: {sentiment} {face} | Score: {score}"
TECHNICAL_LINES_TEMPLATE = (
    "   RSI: {rsi} | MACD: {macd}/{macd_signal} | "
    "BB: {currency}{close} vs U:{upper_band} M:{middle_band} L:{lower_band}\n"
    "   Price: {currency}{close} ({intraday_pct}%) | Vol: {volume}"
)
INSUFFICIENT_DATA_LINE = "   Technical: Insufficient data"
FORECAST_LINE_TEMPLATE = "• {ticker} → {currency}{price}"
SENTIMENT_EMOJIS = {"Positive": "😊", "Negative": "😟", "Neutral": "😐"}


def format_price_line(currency: str = "$") -> Column:
    """Format a column-aligned line for the live price section."""
    ticker = pad_right(F.col("ticker"), 8)
    price_line = format_template(
        PRICE_LINE_TEMPLATE,
        ticker=ticker,
        currency=currency,
        price=pad_left(format_decimal("price", 2, grouped=True), 10),
        change=pad_left(format_decimal("change_pct", 2, signed=True), 6),
    )
    return F.when(F.col("price") != 0, price_line).otherwise(
        format_template(NO_PRICE_LINE_TEMPLATE, ticker=ticker)
    )


def format_sentiment_line() -> Column:
    """Format the sentiment label with its emoji and score."""
    emoji_map = F.create_map(
        *(F.lit(text) for pair in SENTIMENT_EMOJIS.items() for text in pair)
    )
    return format_template(
        SENTIMENT_LINE_TEMPLATE,
        face=emoji_map[F.col("sentiment")],
        score=format_decimal("score", 2),
    )


def format_technical_lines(currency: str = "$") -> Column:
    """Format the indicators and latest bar as two lines, or return an insufficient-data notice."""
    lines = format_template(
        TECHNICAL_LINES_TEMPLATE,
        currency=currency,
        rsi=format_decimal("rsi", 1),
        macd=format_decimal("macd", 3),
        macd_signal=format_decimal("macd_signal", 3),
        close=format_decimal("close_price", 2),
        intraday_pct=format_decimal("intraday_pct", 2, signed=True),
        volume=F.format_string("%,d", "volume"),
        **{band: format_decimal(band, 2) for band in BAND_COLUMNS},
    )
    return F.when(F.col("sufficient"), lines).otherwise(INSUFFICIENT_DATA_LINE)


def format_forecast_line(currency: str = "$") -> Column:
    """Format a line for the forecast section, or return null if the ticker has no forecast."""
    line = format_template(
        FORECAST_LINE_TEMPLATE,
        currency=currency,
        price=format_decimal("forecast_price", 2),
    )
    return F.when(F.isnotnull("forecast_price"), line)
