"""Extract URL hosts and visible text from web pages."""

import html
import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.llm.words import map_texts

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

# HTML elements whose content is not rendered, and those that start a new line.
_HIDDEN_TAGS = "script style noscript template title".split()
_BLOCK_TAGS = """address article aside blockquote body br dd div dl dt figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul""".split()

_HIDDEN_CONTENT_PATTERN = "|".join(
    [r"<!--.*?(?:-->|$)", *(rf"<{tag}\b.*?(?:</{tag}\s*>|$)" for tag in _HIDDEN_TAGS)]
)
_LINE_BREAK_PATTERN = rf"</?(?:{'|'.join(_BLOCK_TAGS)})(?:[\s/][^<>]*)?>"
_REWRITES = (
    (r"[\t\n\f\r]", " "),
    (f"(?i){_HIDDEN_CONTENT_PATTERN}", ""),
    (f"(?i)(?:{_LINE_BREAK_PATTERN})+", "\n"),
    (r"<[A-Za-z/!?][^<>]*>", ""),
    (r"  +", " "),
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(url, _HOST_PATTERN, 1)
    return F.nullif(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def extract_visible_text(markup: Column) -> Column:
    """Extract visible text from HTML, one line per block, without blank lines. Preserves nulls."""
    return map_texts(_extract_text_batch, "string", text=F.make_valid_utf8(markup))


def _extract_text_batch(batch: pa.RecordBatch) -> pa.Array:
    pages = batch["text"]
    for pattern, replacement in _REWRITES:
        pages = pc.replace_substring_regex(pages, pattern, replacement)
    return pa.array([_normalize_text(page) for page in pages.to_pylist()], pa.string())


def _normalize_text(text: str | None) -> str | None:
    return text and "\n".join(
        filter(None, map(str.strip, html.unescape(text).split("\n")))
    )
