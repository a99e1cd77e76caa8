"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """row score size length digest prefix content suspect block shard run place count start
    tokens node label held_out origin lines kept draw _salt _word _bits""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Sequence[tuple], **column_types: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    columns = zip(*rows) if rows else [[]] * len(column_types)
    arrays = [
        pa.array(values, dtype) for values, dtype in zip(columns, column_types.values())
    ]
    df = spark.createDataFrame(pa.table(arrays, [*column_types])).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [(*row, "web")[:3] for row in rows]
    return table(spark, rows, doc_id="int64", text="string", source="string")


def random_text(seed: int, length: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and long texts, ties, and duplicate IDs and rows."""
    long_text = random_text(1, 120_000)
    base_text = random_text(2, 40)
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\v\f\r", "blank"),
        (4, long_text, "books"),
        (5, long_text + " and more", "books"),
        (6, "x" * 300_000, "web"),
        (7, "x" * 299_999 + "y", "web"),
        (8, base_text, "web"),
        (8, base_text, "web"),
        (9, base_text.upper(), None),
        (10, base_text.replace(" ", "\n\t"), "Web"),
        (11, random_text(3, 30), "web"),
        (11, random_text(4, 30), "books"),
        (None, base_text, "web"),
        (None, random_text(5, 9), None),
        (None, None, None),
        (-3, "Ärger ÄRGER ärger mit 日本語 🙂 a\x00b", "é"),
        (12, "one two", "web"),
        (13, "ONE  two", "web"),
        (14, "onet wo", "web"),
        (2**62, "one", "web"),
    ]


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_TO_LOWER))


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_id_and_text(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.select("doc_id", "text").collect()]


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def session_without_join_optimisations(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins and AQE (including skew handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session
