from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    as_multiset,
    table,
    session_without_join_optimisations,
)
from tickerloom.llm import queries
from tickerloom.llm.boilerplate import strip_boilerplate
from tickerloom.llm.web import extract_host, extract_visible_text


def pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string", text="string")


def brute_force(rows, max_page_fraction=0.1):
    def split_and_trim(text):
        return [line.strip(" \t\v\f\r") for line in (text or "").split("\n")]

    hosts = [urlsplit(url or "").hostname for _, url, _ in rows]
    page_counts = Counter(
        (host, line)
        for host, row in zip(hosts, rows)
        for line in set(split_and_trim(row[2]))
    )
    boilerplate = {
        (host, line)
        for (host, line), count in page_counts.items()
        if host
        and line
        and count >= 3
        and count / hosts.count(host) > max_page_fraction
    }
    for host, (page_id, _, text) in zip(hosts, rows):
        lines = (text or "").split("\n")
        content_lines = [
            line
            for line, key in zip(lines, split_and_trim(text))
            if (host, key) not in boilerplate
        ]
        num_nonblank = sum(map(bool, split_and_trim(text)))
        yield page_id, host, text and "\n".join(content_lines), num_nonblank, len(
            lines
        ) - len(content_lines)


def collect_results(stripped_df):
    return as_multiset(
        stripped_df.select("page_id", "host", "text", "n_lines", "n_dropped")
    )


def test_query_matches_brute_force(spark, sample_dir):
    raw_df = queries.read_table(spark, sample_dir, "pages")
    expected = as_multiset(
        brute_force(
            raw_df.select(
                "page_id", "url", extract_visible_text(F.col("html"))
            ).collect()
        )
    )
    assert (
        collect_results(queries.pages_without_boilerplate(spark, sample_dir))
        == expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_edge_cases_match_brute_force(spark, broadcasts):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (i, f"https://A.example/{i}", f"Menu\n\nstory {i}\n Menu\r") for i in range(7)
    ]
    rows += [
        (i, "http://me@a.example:80", "on three of ten\nMenu") for i in (7, 7, None)
    ]
    rows += [
        (10, "http://b.example", "Menu"),
        (11, "http://b.example", "Menu\nMenu\nMenu"),
    ]
    rows += [(i, url, "Menu") for i in (20, 21, 22) for url in (None, "", "no host")]
    rows += [
        (i, "//c.example", text)
        for i, text in enumerate([None, "", long_text, long_text, long_text + "!"])
    ]
    stripped_df = strip_boilerplate(
        pages(spark if broadcasts else session_without_join_optimisations(spark), rows),
        0.3,
    )
    actual = collect_results(stripped_df)
    assert actual == as_multiset(brute_force(rows, 0.3))
    assert (0, "a.example", "\nstory 0", 3, 2) in actual
    assert (None, "a.example", "on three of ten", 2, 1) in actual
    assert (4, "c.example", "line 29999!", 30_000, 29_999) in actual
    assert as_multiset(
        stripped_df.select(*CONFLICTING_COLUMNS).distinct()
    ) == as_multiset([CONFLICTING_COLUMNS])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<P class=x>a\n <b>b</b></p><br/>c &amp; &lt;p&gt;", "a b\nc & <p>"),
        ('a<script>var t="</p>";</script><!-- <p>no -->b<style>p{', "ab"),
        ("1 < 2 > 0", "1 < 2 > 0"),
        ("", ""),
        (None, None),
    ],
)
def test_extract_visible_text(spark, markup, text):
    assert (
        spark.range(1)
        .select(extract_visible_text(F.lit(markup).cast("string")))
        .first()[0]
        == text
    )


def test_extract_host_handles_ipv6_address(spark):
    assert (
        spark.range(1).select(extract_host(F.lit("http://[::1]:80/a@b"))).first()[0]
        == "[::1]"
    )


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(pages(spark, [])).isEmpty()
