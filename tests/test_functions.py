"""Test column expressions against hand-calculated values. All symbols and texts are synthetic."""

from datetime import datetime

from pyspark.sql import functions as F

from tickerloom.functions import numbers, quotes, signals, text, times
from tickerloom.reporting import lines

NAN = float("nan")


def assert_expression_results(spark, schema, expression, cases):
    """Assert the expression's result for each case, given as (*inputs, expected)."""
    df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert [row[0] for row in df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_bar_time_parsing_preserves_local_time(spark):
    value = F.col("value")
    cases = [
        ("2024-01-02 00:00:00+03:00", datetime(2024, 1, 2)),
        ("2024-02-29", datetime(2024, 2, 29)),
        ("2025-03-09T02:30:00Z", datetime(2025, 3, 9, 2, 30)),
        ("2025-02-29", None),
        ("2025-01-01 23:59:60", None),
        ("2025-01-01 00:00:00.5", None),
        ("0000-01-01", None),
        ("2025-01-01\n", None),
        (None, None),
    ]
    assert_expression_results(
        spark,
        "value string",
        F.when(times.is_valid_bar_time(value), times.parse_local_timestamp(value)),
        cases,
    )


def test_time_arithmetic_ignores_session_time_zone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    derived = F.struct(
        times.hour_start("ts"), times.add_days("ts", 1), times.epoch_seconds("ts")
    )
    expected = (datetime(2025, 3, 9, 2), dst_gap_ts.replace(day=10), 1_741_487_400.25)
    assert_expression_results(
        spark, "ts timestamp_ntz", derived, [(dst_gap_ts, expected)]
    )


def test_price_fallback_skips_missing_and_zero_fields(spark):
    cases = [
        (10.0, 11.0, 12.0, 10.0),
        (0.0, 11.0, 12.0, 11.0),
        (None, NAN, 12.0, 12.0),
        (0.0, None, -0.0, None),
        (0.00001, 11.0, 12.0, 0.0),
        (1.00005, None, None, 1.0001),
        (-1.00005, None, None, -1.0001),
        (1e305, None, None, 1e305),
    ]
    schema = ", ".join(f"{name} double" for name in quotes.PRICE_FIELDS)
    assert_expression_results(
        spark, schema, quotes.live_price(quotes.quoted_price()), cases
    )


def test_arrow_matches_sign_of_rounded_change(spark):
    change = quotes.day_change("value")
    cases = [
        (1.5, "▲1.5"),
        (-2.675, "▼-2.68"),
        (-0.004, "─0.0"),
        (-0.0, "─0.0"),
        (NAN, "─0.0"),
    ]
    assert_expression_results(
        spark,
        "value double",
        F.concat(quotes.arrow(change), change),
        cases + [(None, "─0.0")],
    )


def test_decimal_formatting(spark):
    cases = [
        (1234567.125, "+1,234,567.13"),
        (1.0049999999999, "+1.01"),
        (1.004999, "+1.00"),
        (-0.004, "+0.00"),
        (-0.005, "-0.01"),
        (None, "N/A"),
    ]
    assert_expression_results(
        spark,
        "value double",
        numbers.format_decimal("value", 2, signed=True, grouped=True),
        cases,
    )


def test_threshold_boundaries_are_neutral(spark):
    scores = [
        (0.16, "Positive"),
        (0.15 + 1e-12, "Neutral"),
        (-0.15, "Neutral"),
        (None, "Neutral"),
    ]
    assert_expression_results(
        spark,
        "value double",
        signals.sentiment_label("value"),
        scores + [(-0.16, "Negative")],
    )
    zones = [
        (70.0000004, "neutral"),
        (70.0000005, "overbought"),
        (29.9999995, "neutral"),
        (29.9999994, "oversold"),
        (None, None),
    ]
    assert_expression_results(
        spark, "value double", signals.rsi_zone(F.col("value")), zones
    )


def test_symbols_are_trimmed_and_uppercased(spark):
    cases = [
        (" aaa, ,bbb.l\t", ["AAA", "BBB.L"]),
        ("\N{NO-BREAK SPACE}straße 1\n", ["STRASSE 1"]),
        (" , ", []),
    ]
    assert_expression_results(spark, "value string", text.parse_symbols("value"), cases)


def test_html_escaping_round_trips(spark):
    page = text.format_template("<pre>{body}</pre>", body=text.escape_html("value"))
    cases = [(value, value) for value in ("a &amp; b", "</pre> < & >", "\n▲ 😊\n")]
    assert_expression_results(
        spark, "value string", text.extract_element_text(page, "pre"), cases
    )


def test_price_lines_are_padded_without_truncation(spark):
    cases = [
        ("AB", 1234.5, -1.5, "▼", "AB        €  1,234.50  ▼  -1.50%"),
        (
            "ABCDEFGHIJ",
            12345678.9,
            123.0,
            "▲",
            "ABCDEFGHIJ  €12,345,678.90  ▲ +123.00%",
        ),
        ("AB", 0.0, 1.0, "▲", "AB        N/A"),
        ("AB", None, 0.0, "─", "AB        N/A"),
    ]
    schema = "ticker string, price double, change_pct double, arrow string"
    assert_expression_results(spark, schema, lines.format_price_line("€"), cases)
