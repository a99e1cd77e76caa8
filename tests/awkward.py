"""Small input tables covering edge cases.

All data is synthetic, including the tickers, headlines, email addresses and malformed payloads.
"""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
TIME = pa.timestamp("us")
TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
BAR_COLUMNS = dict(
    open_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    close_price=DOUBLE,
    volume=LONG,
)
PRICE_COLUMNS = dict(
    current_price=DOUBLE, regular_market_price=DOUBLE, previous_close=DOUBLE
)
ARTICLES_TYPE = pa.list_(pa.struct(dict(title=TEXT, link=TEXT)))
FLAG_COLUMNS = dict(send_email=pa.bool_(), real_time=pa.bool_())
TABLE_SCHEMAS = {
    "bar_history": dict(ticker=TEXT, ts=TIME, **BAR_COLUMNS),
    "bar_feed": dict(
        ingest_seq=LONG, run_ts=TIME, ticker=TEXT, bar_time=TEXT, **BAR_COLUMNS
    ),
    "quote_ticks": dict(
        seq=LONG, ticker=TEXT, quote_ts=TIME, **PRICE_COLUMNS, change_pct=DOUBLE
    ),
    "news_feed": dict(
        fetch_id=LONG, ticker=TEXT, fetched_at=TIME, articles=ARTICLES_TYPE
    ),
    "feed_payloads": dict(
        payload_id=LONG, feed=TEXT, ticker=TEXT, fetched_at=TIME, payload=TEXT
    ),
    "watchlists": dict(
        report_id=LONG, symbols=TEXT, **FLAG_COLUMNS, alert_threshold=DOUBLE
    ),
    "report_recipients": dict(report_id=LONG, sender=TEXT, recipients=pa.list_(TEXT)),
    "rated_headlines": dict(headline_id=LONG, title=TEXT, tone=pa.int32()),
    "default_tickers": dict(ticker=TEXT, pos=LONG),
    "sentiment_lexicon": dict(word=TEXT, polarity=DOUBLE),
}

# DST starts on this date, so 02:00-03:00 does not exist in the test session's time zone.
DST_START = datetime(2025, 3, 9)
BARS_PER_TICKER = {
    "BUSY": 420,
    "A&B<.X": 95,
    "FLAT.X": 60,
    "LONGERTHAN8.Y.Z": 30,
    "ÉÑ": 29,
    "GAPPY": 70,
    "T20": 20,
    "T19": 19,
    "T14": 14,
    "T13": 13,
    "busy": 1,
    "BUSY ": 2,
}
TICKERS = [*BARS_PER_TICKER, "NOHISTORY"]
LEXICON = [
    ("rally", 0.71),
    ("weak", -0.37),
    ("slump", -0.67),
    ("calm", 0.15),
    ("güçlü", 0.483),
]
TITLES = [
    "Rally!",
    "NOT weak, never-slump",
    "no no rally",
    "calm",
    "not calm",
    "GÜÇLÜ rally's 2slump",
    "weak\nweak\xa0<b>update</b>",
    "slump 市場 🔔",
    "never",
    "update",
    "   ",
    "",
    None,
    "filler " * 900 + "slump",
]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def append_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    records = [dict(zip(TABLE_SCHEMAS[table_name], row, strict=True)) for row in rows]
    staging_path = table_dir / "_landing"
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name])),
        staging_path,
    )
    os.utime(
        staging_path,
        (staging_path.stat().st_atime, staging_path.stat().st_mtime + file_index),
    )
    staging_path.rename(table_dir / f"{file_index}.parquet")


def bars(
    ticker: str, closes: list[float], start: datetime = datetime(2024, 1, 1)
) -> list[tuple]:
    """Build one daily bar for each closing price."""
    return [
        (ticker, start + timedelta(days=day), *[float(close)] * 4, 100)
        for day, close in enumerate(closes)
    ]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in random order."""
    rng = random.Random(seed)
    rows_by_table = {
        "bar_history": _generate_bar_history(rng),
        "bar_feed": _with_duplicates(rng, _generate_bar_feed(rng)),
        "quote_ticks": _with_duplicates(rng, _generate_quotes(rng)),
        "news_feed": _with_duplicates(rng, _generate_news(rng)),
        "feed_payloads": _generate_payloads(),
        "watchlists": _generate_watchlists(rng),
        "report_recipients": _generate_recipients(),
        "rated_headlines": [
            (headline_id, rng.choice(TITLES), rng.choice([-1, 0, 1, 1, 7, None]))
            for headline_id in range(-20, 150)
        ],
        "default_tickers": [("GAPPY", 5), ("BUSY", 2), ("UNKNOWN", 3)],
        "sentiment_lexicon": list(LEXICON),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of the rows, and repeat one row to about a third of the table to add skew."""
    return (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 2]] * (len(rows) // 2)
    )


def _random_ticker(rng: random.Random) -> str:
    return "BUSY" if rng.random() < 0.4 else rng.choice(TICKERS)


def _generate_bar_history(rng: random.Random) -> list[tuple]:
    rows = []
    for ticker, num_bars in BARS_PER_TICKER.items():
        ts = DST_START + timedelta(days=1)
        price = rng.choice([0.07, 30.0, 1.2e6])
        for i in range(num_bars):
            is_flat = ticker == "FLAT.X" or 100 < i < 330
            price *= 1 if is_flat else rng.uniform(0.95, 1.05)
            close_price = (
                price
                if is_flat
                else rng.choices([price, 0.0, price / 100], [40, 1, 1])[0]
            )
            open_price = rng.choices([price * 1.013, 0.0], [6, 1])[0]
            volume = 0 if is_flat else rng.randrange(rng.choice([1, 10**4, 2**45]))
            rows.append(
                (ticker, ts, open_price, price * 1.1, price * 0.9, close_price, volume)
            )
            gap_hours = [24, 24, 24, 72, 21.5, 2.5] + (
                [168, 192, 900] if ticker == "GAPPY" else []
            )
            ts -= timedelta(hours=rng.choice(gap_hours))
    return rows


def _generate_bar_feed(rng: random.Random) -> list[tuple]:
    valid_formats = [
        "{}",
        "{} 00:00:00",
        "{} 00:00:00+03:00",
        "{}T00:00:00Z",
        "{}T02:30:00-05:00",
    ]
    invalid_formats = [
        None,
        "",
        "2025-02-30",
        "{} 24:00:00",
        "{}Z",
        " {}",
        "{}\n",
        "{} 00:00",
        "2025-3-4",
    ]
    run_timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 12),
        datetime(2025, 3, 31),
    ]
    rows = []
    for ingest_seq in rng.sample(range(-50, 5_000), 500):
        day = DST_START.date() + timedelta(
            days=rng.choice([-80, -30, -9, -8, -1, 0, 1, 2, 3])
        )
        time_format = rng.choice(
            invalid_formats if rng.random() < 0.1 else valid_formats
        )
        prices = rng.choices(
            [10.5, 11.25, 0.0, -1.0, NAN, None], [40, 8, 1, 1, 1, 1], k=4
        )
        volume = rng.choices([500, 2**62, None], [20, 2, 1])[0]
        bar_time = time_format and time_format.format(day)
        rows.append(
            (
                ingest_seq,
                rng.choice(run_timestamps),
                _random_ticker(rng),
                bar_time,
                *prices,
                volume,
            )
        )
    return rows + [(5_001, DST_START, "ONLYBAD", None, 1.0, 1.0, 1.0, 1.0, 1)]


def _generate_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    current_ts = DST_START - timedelta(hours=20)
    for seq in range(-10, 900):
        current_ts += timedelta(minutes=rng.choice([0, 0, 5, 10]))
        lag = timedelta(minutes=rng.choices([0, 20, 3_000], [20, 2, 1])[0])
        typical_price = round(rng.uniform(29, 31), rng.choice([0, 2, 6]))
        edge_case_prices = [None, NAN, 0.0, 0.00001, 30.00005, -2.5, 1234567.125]
        prices = rng.choices(
            [typical_price, *edge_case_prices], [24, 10, 3, 3, 1, 1, 1, 1], k=3
        )
        change_pct = rng.choice([None, NAN, -0.004, 0.005, -2.675, 1.005, 123.456, 0.0])
        rows.append((seq, _random_ticker(rng), current_ts - lag, *prices, change_pct))
    return rows + [(900, "NEVERPRICED", current_ts, None, 0.0, NAN, 1.5)]


def _generate_news(rng: random.Random) -> list[tuple]:
    links = [None, "", *(f"https://news.example.com/{i}" for i in range(12))]

    def generate_article() -> dict | None:
        article = {"title": rng.choice(TITLES), "link": rng.choice(links)}
        return article if rng.random() < 0.9 else None

    def generate_articles() -> list | None:
        articles = [generate_article() for _ in range(rng.choice([0, 1, 1, 3, 8]))]
        return articles if rng.random() < 0.9 else None

    fetch_times = (
        DST_START + timedelta(hours=rng.randrange(-150, 40)) for _ in range(205)
    )
    return [
        (fetch_id, _random_ticker(rng), ts, generate_articles())
        for fetch_id, ts in enumerate(fetch_times, -5)
    ]


def _generate_payloads() -> list[tuple]:
    header = "Date,Open,High,Low,Close,Volume"
    error_payloads = [None, "", "null", "<html>Try later</html>", "{}", "[]"]
    payloads_by_feed = {
        "bars": [
            f"{header}\r\n2025-03-03,1,2.,.5,-1.5,7\r\n\r\n{header}\r\n2025-03-04,1,2,3,4,5\r\n",
            "Datetime,Close,x,Close,Low,High,Open,Volume\n2025-03-09T02:30:00Z,1,,9,2,3,4,+5",
            f"{header}\n2025-03-03,NaN,1,1,1,1\n2025-03-03,1,1,1,1,1.0\n2025-03-03, 1,1,1,1,1",
            f"{header}\n2025-03-03,1,1,1,1\n2025-03-03,1,1,1,1,1,\n2025-03-03,1,1,1,1,{2**63}",
            "date,Open,High,Low,Close,Volume\n2025-03-03,1,1,1,1,1",
        ],
        "quote": [
            '{"currentPrice":0,"regularMarketPrice":1.23455,"regularMarketChangePercent":-1e-3}',
            ' {\n"currentPrice": "7", "previousClose": 12, "x": {"regularMarketPrice": 3}} ',
            '{"CurrentPrice": 5, "regularMarketPrice": {"raw": 1}, "previousClose": true}',
            '{"currentPrice": 5} and more',
            '{"currentPrice": 5',
            '[{"currentPrice": 5}]',
        ],
        "news": [
            '[{"title": " a\\n\\u00e9 ", "link": 3}, null, {"x": {"title": "b"}, "link": ""}]',
            '[{"title": "a"}, "b"]',
            '[{"title": "a"}',
            '{"title": "a"}',
        ],
    }
    payloads = [
        (feed, text)
        for feed, texts in payloads_by_feed.items()
        for text in texts + error_payloads
    ]
    return [
        (payload_id, feed, "BUSY", DST_START, text)
        for payload_id, (feed, text) in enumerate(payloads)
    ]


def _generate_watchlists(rng: random.Random) -> list[tuple]:
    raw_symbols = [
        None,
        "",
        " ,\t, ",
        "\xa0busy\n,BUSY,,éñ\u3000",
        "onlybad, two words",
        "neverpriced",
    ]
    raw_symbols += [",".join(rng.sample(TICKERS, 5)).lower() for _ in range(18)]
    thresholds = [2.0, 0.0, -1.0, None, NAN, 100.0, 3.5]
    return [
        (
            report_id,
            symbols,
            report_id % 3 > 0,
            report_id % 8 < 7,
            thresholds[report_id % len(thresholds)],
        )
        for report_id, symbols in enumerate(raw_symbols)
    ]


def _generate_recipients() -> list[tuple]:
    clean_email = "one@example.com"
    dirty_email = " OTHER@example.com"
    recipient_lists = [
        [clean_email],
        [None, dirty_email, "", clean_email, dirty_email],
        None,
        [],
        [None, ""],
    ]
    return [
        (i, "desk@example.com", recipient_lists[i % len(recipient_lists)])
        for i in range(21)
    ]
