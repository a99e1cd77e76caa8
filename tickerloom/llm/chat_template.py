"""The chat template: ``<turn role>``, a newline, the text, ``</turn>`` and a newline.

Angle brackets occur only in these delimiters. They are HTML-escaped in roles and texts, so content
cannot close its turn or inject another, and every text round-trips exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN = "<turn "
_AFTER_ROLE = ">\n"
CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape(text: Column) -> Column:
    """Escape the characters reserved by the template."""
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by ``escape``."""
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def turn_header(role: Column) -> Column:
    """Build the header that precedes a turn's text."""
    return F.concat(F.lit(_OPEN), escape(role), F.lit(_AFTER_ROLE))


def render_turn(role: Column, text: Column) -> Column:
    """Render a single turn with the chat template."""
    return F.concat(turn_header(role), escape(text), F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(segment: Column) -> Column:
        role = F.substr(
            F.substring_index(segment, _AFTER_ROLE, 1), F.lit(len(_OPEN) + 1)
        )
        text = F.substring_index(segment, _AFTER_ROLE, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, CLOSE), ""), parse_turn)
