"""Raw feed response parsers. Malformed input is quarantined with a reason and never fails a job."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.quotes import day_change, live_price, quoted_price
from tickerloom.functions.times import is_valid_bar_time, parse_local_timestamp
from tickerloom.schemas import BAR_PRICE_COLUMNS
from tickerloom.sources.tables import Table

# Accepted CSV header names for each bar field, in order of preference.
BAR_HEADERS = {
    "bar_time": ("Date", "Datetime"),
    "open_price": ("Open",),
    "high_price": ("High",),
    "low_price": ("Low",),
    "close_price": ("Close",),
    "volume": ("Volume",),
}

# Maps each output column to its JSON key in a quote response.
QUOTE_KEYS = {
    "current_price": "currentPrice",
    "regular_market_price": "regularMarketPrice",
    "previous_close": "previousClose",
    "source_change_pct": "regularMarketChangePercent",
}

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_PREFIX = "_"
_LINEAGE_COLUMNS = ("payload_id", "feed", "ticker", "fetched_at")


class ParseResult(NamedTuple):
    """Parsed rows and rejected records. Rejects use the schema of ``get_quarantine_table``."""

    rows: DataFrame
    rejects: DataFrame


def get_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of malformed payloads and lines. ``line_no`` is 0 for a whole payload."""
    schema = (
        "payload_id bigint, feed string, ticker string, fetched_at timestamp_ntz, line_no int, "
        "reason string, content string"
    )
    return Table(spark, path, schema, ("payload_id", "line_no"), "fetched_at", "month")


def parse_bar_files(payloads: DataFrame) -> ParseResult:
    """Parse bars from CSV payloads, using each file's header line to locate its columns."""
    positions = (
        _find_header_position(names).alias(field)
        for field, names in BAR_HEADERS.items()
    )
    files_df = (
        payloads.filter("feed = 'bars'")
        .withColumn("header", F.split(F.get(F.split("payload", r"\r?\n", 2), 0), ","))
        .withColumn("places", F.struct(*positions))
    )
    has_header = F.expr(
        " AND ".join(f"places.{field} IS NOT NULL" for field in BAR_HEADERS)
    )
    csv_rows = F.transform(
        F.split("payload", r"\r?\n"), lambda line: F.split(line, ",")
    )
    lines_df = (
        files_df.select(
            *_LINEAGE_COLUMNS,
            "places",
            F.size("header").alias("width"),
            F.posexplode(F.when(has_header, csv_rows)).alias("index", "cells"),
        )
        .filter("index > 0")
        .withColumns(
            {field: F.expr(f"get(cells, places.{field})") for field in BAR_HEADERS}
        )
        .withColumns(
            {"line_no": F.col("index") + 1, "reason": _line_rejection_reason()}
        )
    )
    bars_df = lines_df.filter("reason IS NULL").select(
        "payload_id",
        "line_no",
        "ticker",
        "fetched_at",
        parse_local_timestamp(F.col("bar_time")).alias("ts"),
        *(
            F.col(column).try_cast("double").alias(column)
            for column in BAR_PRICE_COLUMNS
        ),
        F.col("volume").try_cast("long").alias("volume"),
    )
    rejected_lines_df = lines_df.filter(
        "reason IS NOT NULL AND cells != array('')"
    ).select(
        *_LINEAGE_COLUMNS,
        "line_no",
        "reason",
        F.array_join("cells", ",").alias("content"),
    )
    rejected_files_df = _to_quarantine_rows(
        files_df.filter(~has_header), "no header with the bar columns"
    )
    return ParseResult(bars_df, rejected_files_df.unionByName(rejected_lines_df))


def parse_quotes(payloads: DataFrame) -> ParseResult:
    """Parse one typed quote per response. Price and change are null for malformed responses."""
    responses_df = _with_json_body(
        payloads.filter("feed = 'quote'"), QUOTE_KEYS.values()
    )
    quotes_df = responses_df.select(
        "payload_id",
        "ticker",
        F.col("fetched_at").alias("quote_ts"),
        F.isnotnull("body").alias("readable"),
        *(
            _get_json_number(F.col("body"), key).alias(column)
            for column, key in QUOTE_KEYS.items()
        ),
    ).withColumns(
        {
            "price": live_price(quoted_price()),
            "change_pct": day_change("source_change_pct"),
        }
    )
    return ParseResult(
        quotes_df,
        _to_quarantine_rows(responses_df.filter("body IS NULL"), "not a JSON object"),
    )


def parse_fetches(payloads: DataFrame) -> ParseResult:
    """Parse each news response into one row. ``articles`` is null for malformed responses."""
    keys = ("title", "link")
    responses_df = _with_json_body(
        payloads.filter("feed = 'news'"), keys, as_array=True
    )
    articles = F.transform(
        "body",
        lambda item: F.struct(
            *(_get_json_string(item, key).alias(key) for key in keys)
        ),
    )
    fetches_df = responses_df.select(
        "payload_id", "ticker", "fetched_at", articles.alias("articles")
    )
    malformed_df = responses_df.filter("body IS NULL")
    return ParseResult(
        fetches_df, _to_quarantine_rows(malformed_df, "not a JSON array of objects")
    )


def parse_news(payloads: DataFrame) -> ParseResult:
    """Parse news responses into one row per article, numbered in feed order."""
    fetches_df, rejects_df = parse_fetches(payloads)
    # Use posexplode_outer so that Spark does not infer a filter that parses each payload again.
    articles_df = fetches_df.select(
        "*", F.posexplode_outer("articles").alias("index", "article")
    )
    headlines_df = articles_df.filter("index IS NOT NULL").selectExpr(
        "payload_id",
        "index + 1 AS pos",
        "ticker",
        "fetched_at",
        "article.title",
        "article.link",
    )
    return ParseResult(headlines_df, rejects_df)


def _find_header_position(names: tuple[str, ...]) -> Column:
    positions = (
        F.expr(f"nullif(int(array_position(header, '{name}')), 0) - 1")
        for name in names
    )
    return F.coalesce(*positions)


def _line_rejection_reason() -> Column:
    """Return the rejection reason for a CSV line, or null if it is a valid bar."""
    volume = F.col("volume")
    reason = (
        F.when(F.expr("size(cells) != width"), "wrong number of fields")
        .when(~is_valid_bar_time(F.col("bar_time")), "bad bar_time")
        .when(
            ~volume.rlike(_INTEGER_PATTERN) | volume.try_cast("long").isNull(),
            "bad volume",
        )
    )
    for column in BAR_PRICE_COLUMNS:
        overflows = F.expr(f"abs(try_cast({column} AS double)) = double('inf')")
        reason = reason.when(
            ~F.col(column).rlike(_DECIMAL_PATTERN) | overflows, f"bad {column}"
        )
    return reason


def _with_json_body(
    payloads: DataFrame, keys: Iterable[str], as_array: bool = False
) -> DataFrame:
    """Add a parsed ``body``, null unless the payload is exactly one object or array of objects.

    Values are parsed as strings to avoid type errors. Every JSON string in the payload is first
    prefixed to distinguish it from stringified values of other types. Spark ignores anything after
    the first complete value, so the payload is wrapped in an array that ends with a sentinel
    (``seal``). The sentinel's key has no prefix, so a payload cannot spoof it.
    """
    body_type = f"struct<seal: string, {', '.join(f'{_STRING_PREFIX}{key}: string' for key in keys)}>"
    sentinel = '{"seal": 1}'
    sentinel_expr = "envelope.items[1]"
    if as_array:
        body_type = f"array<{body_type}>"
        sentinel = f"[{sentinel}]"
        sentinel_expr = f"get({sentinel_expr}, 0)"
    prefixed_payload = F.regexp_replace(
        "payload", _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1'
    )
    envelope = F.from_json(
        F.concat(F.lit('{"items": ['), prefixed_payload, F.lit(f", {sentinel}]}}")),
        f"items array<{body_type}>, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid_envelope = "envelope.malformed IS NULL AND size(envelope.items) = 2"
    body = F.expr(
        f"IF({is_valid_envelope}, nvl2({sentinel_expr}.seal, envelope.items[0], NULL), NULL)"
    )
    return (
        payloads.withColumn("envelope", envelope)
        .withColumn("body", body)
        .drop("envelope")
    )


def _get_json_number(item: Column, key: str) -> Column:
    return item[_STRING_PREFIX + key].try_cast("double")


def _get_json_string(item: Column, key: str) -> Column:
    text = item[_STRING_PREFIX + key]
    return F.when(
        text.startswith(_STRING_PREFIX), F.substr(text, F.lit(len(_STRING_PREFIX) + 1))
    )


def _to_quarantine_rows(payloads: DataFrame, reason: str) -> DataFrame:
    return payloads.select(
        *_LINEAGE_COLUMNS,
        F.lit(0).alias("line_no"),
        F.lit(reason).alias("reason"),
        F.col("payload").alias("content"),
    )
