"""Split conversations into training windows that fit a token budget, using only SQL functions.

Prefix sums of token counts give each turn a start and end offset. Overlapping frames, each sized to
the budget remaining after the system turn, cover these offsets, and a turn belongs to the first
frame that contains its end. Window assignment is therefore pure arithmetic, and regardless of a
conversation's length, no task holds more of it than one chunk of turns or one window.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm import chat_template

_TURNS_PER_CHUNK = 256
_CHUNK_KEYS = ["conversation", "stretch"]
_TARGET_ROLE = "assistant"


def estimated_tokens(text: Column) -> Column:
    """Estimate one token per four bytes, a good approximation for BPE vocabularies."""
    return F.ceil(F.octet_length(text) / 4)


def build_chat_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Build training windows from conversation turns (``conv_id``, ``turn``, ``role``, ``text``).

    A window contains the conversation's leading system turn, if any, then as many complete earlier
    turns as fit in both ``history`` tokens and the ``budget``, then its new turns. Each turn is new
    in exactly one window. Returns ``conv_id``, ``position`` (the windows' sort key), ``text``,
    ``n_tokens``, ``n_repeated`` (leading turns repeated from an earlier window) and ``loss_spans``:
    the zero-based ``start`` and the ``length``, in code points, of each new assistant text. Turns
    are never truncated: one that does not fit alongside the system turn gets its own window,
    flagged ``over_budget``. History uses at most half of the budget left after the system turn.

    Turns are ordered by number with nulls last, and ties are broken by role and text. Duplicate
    rows are separate turns. A null role or text is treated as empty, and rows with a null id form
    one conversation. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 <= history < budget:
        raise ValueError("history must be at least 0 and less than the budget")
    spans = _build_window_spans(
        _with_token_offsets(turns, count_tokens), budget, history
    )
    remaining_tokens = budget - _system_tokens() - (F.col("end") - F.col("start"))
    history_start = F.col("start") - F.least("overlap", remaining_tokens)
    history_turns = F.filter(
        "past", lambda past_turn: past_turn.start >= history_start
    )["turn"]
    context = F.concat(F.array_compact(F.array("system")), history_turns)
    windows = spans.withColumn("context", context).select(
        "conversation.conv_id",
        F.col("start").alias("position"),
        F.concat("context", "own.turn").alias("turns"),
        F.when(F.col("start") > 0, F.size("context")).otherwise(0).alias("n_repeated"),
    )
    n_tokens = F.aggregate(
        "turns.tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return windows.select(
        "conv_id",
        "position",
        F.array_join("turns.rendered", "").alias("text"),
        n_tokens.alias("n_tokens"),
        "n_repeated",
        _loss_spans(F.col("turns"), F.col("n_repeated")).alias("loss_spans"),
    ).withColumn("over_budget", F.col("n_tokens") > budget)


def extract_new_turns(text: Column, n_repeated: Column) -> Column:
    """Parse a window's text and return the turns not repeated from an earlier window."""
    return F.filter(chat_template.parse(text), lambda _, index: index >= n_repeated)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return F.transform(
        loss_spans,
        lambda span: chat_template.unescape(
            F.substr(text, span.start + 1, span.length)
        ),
    )


def _system_tokens() -> Column:
    return F.coalesce("system.tokens", F.lit(0))


def _with_token_offsets(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return each ``turn`` with its ``start``, ``end`` and its conversation's ``system`` turn.

    Offsets and the conversation ``length`` are measured in tokens from the end of the system turn.
    Tokens are first summed per chunk of turn numbers (the ``stretch`` column). Each turn then adds
    the running total within its chunk to the total of the preceding chunks.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    df = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.floor(turn_number / _TURNS_PER_CHUNK).alias("stretch"),
        turn_number.alias("number"),
        role.alias("role"),
        text.alias("text"),
    )
    rendered = chat_template.render_turn(F.col("role"), F.col("text"))
    df = df.withColumn(
        "tokens", F.greatest(count_tokens(rendered).cast("long"), F.lit(1))
    )
    turn = F.struct("role", rendered.alias("rendered"), "tokens")

    is_system = F.col("role") == "system"
    system_fields = [
        F.when(is_system, F.col("text")),
        F.when(is_system, turn).alias("system"),
    ]
    conversation_window = Window.partitionBy("conversation").orderBy("stretch")
    chunks = (
        df.groupBy(*_CHUNK_KEYS)
        .agg(
            F.sum("tokens").alias("tokens"),
            F.min(F.struct("number", "role", *system_fields)).alias("opener"),
        )
        .select(
            *_CHUNK_KEYS,
            (F.sum("tokens").over(conversation_window) - F.col("tokens")).alias(
                "before"
            ),
            F.sum("tokens").over(Window.partitionBy("conversation")).alias("total"),
            F.first("opener.system").over(conversation_window).alias("system"),
        )
    )
    chunk_window = Window.partitionBy(*_CHUNK_KEYS).orderBy("number", "role", "text")
    chunk_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.join(chunks, _CHUNK_KEYS)
        .withColumn(
            "end",
            F.col("before") + F.sum("tokens").over(chunk_window) - _system_tokens(),
        )
        .withColumn("start", F.greatest(F.col("end") - F.col("tokens"), F.lit(0)))
        .withColumn("length", F.col("total") - _system_tokens())
        .select("conversation", "system", "length", "start", "end", turn.alias("turn"))
    )


def _build_window_spans(
    turns_with_offsets: DataFrame, budget: int, history: int
) -> DataFrame:
    """Collect each window's new turns (``own``) and candidate history turns (``past``).

    Frame f maps to span 2f. A turn that does not fit in the frame containing its end gets its own
    span, 2f + 1, where f is the frame containing its start. The span after 2f is therefore 2f + 1
    or 2f + 2, so the turns of every frame except the last are replicated to both.
    """
    frame_size = F.greatest(budget - _system_tokens(), F.lit(1))
    overlap = F.least(F.lit(history), F.floor(frame_size / 2))

    def get_frame_index(offset_col: str) -> Column:
        return F.greatest(
            F.ceil((F.col(offset_col) - frame_size) / (frame_size - overlap)), F.lit(0)
        )

    fits_frame = F.col("start") >= get_frame_index("end") * (frame_size - overlap)
    # The first turn stays with the system turn, even if it does not fit.
    standalone_span = F.when(
        F.col("start") > 0, 2 * get_frame_index("start") + 1
    ).otherwise(0)
    primary_span = F.when(fits_frame, 2 * get_frame_index("end")).otherwise(
        standalone_span
    )
    num_replicas = F.when(
        fits_frame & (get_frame_index("end") < get_frame_index("length")), 2
    ).otherwise(0)
    target_spans = F.posexplode(
        F.sequence(primary_span, primary_span + num_replicas)
    ).alias("away", "span")
    exploded_turns = turns_with_offsets.select(
        "*", overlap.alias("overlap"), target_spans
    )

    def collect_turns(condition: Column) -> Column:
        entry = F.when(condition & (F.col("end") > 0), F.struct("start", "turn"))
        return F.sort_array(F.collect_list(entry))

    is_primary = F.col("away") == 0
    spans = exploded_turns.groupBy("conversation", "span", "overlap").agg(
        F.min(F.when(is_primary, F.col("start"))).alias("start"),
        F.max("end").alias("end"),
        F.first("system").alias("system"),
        collect_turns(is_primary).alias("own"),
        collect_turns(~is_primary).alias("past"),
    )
    return spans.filter("start IS NOT NULL")


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    header_length = F.length(chat_template.turn_header(F.lit(_TARGET_ROLE)))

    def make_state(index: Column, offset: Column, spans: Column) -> Column:
        return F.struct(
            index.alias("place"), offset.alias("offset"), spans.alias("spans")
        )

    def merge_turn(acc: Column, turn: Column) -> Column:
        length = F.length(turn.rendered)
        span = F.struct(
            (acc.offset + header_length).alias("start"),
            (length - header_length - len(chat_template.CLOSE)).alias("length"),
        )
        is_target = (turn.role == _TARGET_ROLE) & (acc.place >= n_repeated)
        spans = F.when(is_target, F.array_append(acc.spans, span)).otherwise(acc.spans)
        return make_state(acc.place + 1, acc.offset + length, spans)

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        turns,
        make_state(F.lit(0), F.lit(0), empty_spans),
        merge_turn,
        lambda acc: acc.spans,
    )
