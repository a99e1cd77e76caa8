"""Column functions for symbol parsing, tokenization, string formatting and HTML escaping."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that negate the following word.
NEGATORS = ("not", "no", "never")

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# HTML special characters and their entities. The ampersand comes first to avoid double escaping.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def parse_symbols(symbols: Column | str) -> Column:
    """Split comma-separated symbols into a trimmed, uppercase array, dropping empty entries."""
    normalized = F.transform(
        F.split(symbols, ","),
        lambda symbol: F.upper(F.btrim(symbol, F.lit(WHITESPACE))),
    )
    return F.array_remove(normalized, "")


def exchange_code(ticker: Column | str = "ticker") -> Column:
    """Return the suffix after the ticker's last dot, or an empty string if it has no dot."""
    return F.when(
        F.contains(ticker, F.lit(".")), F.substring_index(ticker, ".", -1)
    ).otherwise("")


def words(title: Column | str) -> Column:
    """Tokenize a title into lowercase sequences of Unicode letters."""
    return F.transform(
        F.regexp_extract_all(title, F.lit(r"\p{L}+"), 0), lambda word: F.lower(word)
    )


def format_template(template: str, **fields: Column | str) -> Column:
    """Render a ``str.format`` template as a string column.

    Each placeholder resolves to the matching column or string literal in ``fields``, falling back
    to the column of the same name.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(F.lit(fields[name]) if name in fields else name)
    return F.concat(*parts)


def pad_left(text: Column, width: int) -> Column:
    """Left-pad text with spaces to ``width`` without truncating longer values."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def pad_right(text: Column, width: int) -> Column:
    """Right-pad text with spaces to ``width`` without truncating longer values."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def escape_html(text: Column | str) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in HTML_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def extract_element_text(html: Column | str, tag: str) -> Column:
    """Extract the text of the first ``tag`` element and reverse ``escape_html``."""
    text = F.regexp_extract(html, f"<{tag}[^>]*>([^<]*)</{tag}>", 1)
    for character, entity in reversed(HTML_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text
