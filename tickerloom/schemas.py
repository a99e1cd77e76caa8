"""Input table schemas and the column groups shared across operators.

All timestamps are timezone-naive. Bar timestamps are in exchange local time; all others are UTC.
"""

BAR_KEY = ("ticker", "ts")
BAR_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*BAR_PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS)
CLOSE_COLUMNS = (*BAR_KEY, "close_price")

# Holds the raw text of a feed record that does not match its schema.
CORRUPT_RECORD_COLUMN = "unreadable_record"

BAND_COLUMNS = ("upper_band", "middle_band", "lower_band")
INDICATOR_COLUMNS = ("rsi", "macd", "macd_signal", *BAND_COLUMNS)

BAR_VALUE_FIELDS = "open_price double, high_price double, low_price double, close_price double, volume bigint"
INDICATOR_FIELDS = ", ".join(f"{name} double" for name in INDICATOR_COLUMNS)

BAR_HISTORY_SCHEMA = f"ticker string, ts timestamp_ntz, {BAR_VALUE_FIELDS}"
BAR_FEED_SCHEMA = f"ingest_seq bigint, run_ts timestamp_ntz, ticker string, bar_time string, {BAR_VALUE_FIELDS}"
QUOTE_TICKS_SCHEMA = (
    "seq bigint, ticker string, quote_ts timestamp_ntz, current_price double, "
    "regular_market_price double, previous_close double, change_pct double"
)
NEWS_FEED_SCHEMA = (
    "fetch_id bigint, ticker string, fetched_at timestamp_ntz, "
    "articles array<struct<title: string, link: string>>"
)
FEED_PAYLOADS_SCHEMA = "payload_id bigint, feed string, ticker string, fetched_at timestamp_ntz, payload string"
WATCHLISTS_SCHEMA = (
    "report_id bigint, symbols string, send_email boolean, real_time boolean, "
    "alert_threshold double"
)
REPORT_RECIPIENTS_SCHEMA = "report_id bigint, sender string, recipients array<string>"
RATED_HEADLINES_SCHEMA = "headline_id bigint, title string, tone int"
DEFAULT_TICKERS_SCHEMA = "ticker string, pos bigint"
SENTIMENT_LEXICON_SCHEMA = "word string, polarity double"

INPUT_SCHEMAS = {
    "bar_history": BAR_HISTORY_SCHEMA,
    "bar_feed": BAR_FEED_SCHEMA,
    "quote_ticks": QUOTE_TICKS_SCHEMA,
    "news_feed": NEWS_FEED_SCHEMA,
    "feed_payloads": FEED_PAYLOADS_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "report_recipients": REPORT_RECIPIENTS_SCHEMA,
    "rated_headlines": RATED_HEADLINES_SCHEMA,
    "default_tickers": DEFAULT_TICKERS_SCHEMA,
    "sentiment_lexicon": SENTIMENT_LEXICON_SCHEMA,
}
