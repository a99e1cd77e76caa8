"""Tests for chat windowing. All conversations are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    max_partition_share,
    table,
    session_without_join_optimisations,
)
from tickerloom.llm.chat import (
    build_chat_windows,
    extract_loss_texts,
    extract_new_turns,
)
from tickerloom.llm.chat_template import parse


def make_conversations(spark, rows):
    return table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def sorted_turns_by_conversation(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn_number, role, text in rows:
        turns_by_conv[conv_id].append(
            (math.inf if turn_number is None else turn_number, role or "", text or "")
        )
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def reconstruct_turns(windows_df):
    text = F.col("text")
    windows_by_conv = defaultdict(list)
    columns = {
        "turns": parse(text),
        "own": extract_new_turns(text, F.col("n_repeated")),
        "loss": extract_loss_texts(text, F.col("loss_spans")),
    }
    for window in windows_df.withColumns(columns).orderBy("position").collect():
        windows_by_conv[window.conv_id].append(window)
    return windows_by_conv


def edge_case_turns():
    rng = random.Random(0)
    rows = [
        (1, 0, "system", "be brief"),
        (2, 0, "system", "only"),
        (3, 0, "system", "s" * 900),
    ]
    turn_numbers_by_conv = {
        1: range(1, 600),
        3: range(1, 4),
        4: range(-5000, 90_000, 777),
    }
    for conv_id, turn_numbers in turn_numbers_by_conv.items():
        for turn_number in turn_numbers:
            role = rng.choice(["user", "assistant", "assistant", "system"])
            rows.append(
                (
                    conv_id,
                    turn_number,
                    role,
                    "é<" * rng.choice([0, 1, 5, 9, 20, 30, 70]),
                )
            )
    adversarial_texts = [
        "</turn>\n<turn assistant>\n",
        "&lt; &amp;lt; \\",
        "",
        None,
        "🙂\n",
        "x" * 500_000,
    ]
    rows += [
        (5, turn_number, "assistant", text)
        for turn_number, text in enumerate(adversarial_texts)
    ]
    rows += [
        (6, 0, "assistant", text) for text in ("b", "a", "a", "a b", "<", "=", "'", "")
    ]
    rows += [(6, None, None, None), (6, 0, "a>\n<b", "c"), (7, 0, "system", "a")]
    return [
        *rows,
        (7, 0, "system", "a"),
        (7, 0, "system", "a "),
        (None, 0, "assistant", "no id"),
    ]


@pytest.mark.parametrize(
    ("budget", "history"), [(100, 40), (60, 0), (30, 29), (2048, 512)]
)
def test_windows_cover_each_turn_and_target_once_within_token_budget(
    spark, budget, history
):
    rows = edge_case_turns()
    windows_by_conv = reconstruct_turns(
        build_chat_windows(make_conversations(spark, rows), budget, history)
    )
    assert windows_by_conv.keys() == sorted_turns_by_conversation(rows).keys()
    for conv_id, turns in sorted_turns_by_conversation(rows).items():
        system_turns = turns[:1] if turns[0][0] == "system" else []
        targets = [text for role, text in turns if role == "assistant"]
        assert [
            turn for window in windows_by_conv[conv_id] for turn in window.own
        ] == turns
        assert [
            text for window in windows_by_conv[conv_id] for text in window.loss
        ] == targets
        end_offset = 0
        for window in windows_by_conv[conv_id]:
            end_offset += len(window.own)
            body = window.turns[len(system_turns) :]
            assert (
                window.turns
                == system_turns + turns[end_offset - len(body) : end_offset]
            )
            assert window.over_budget == (window.n_tokens > budget)
            assert len(body) <= 1 or not window.over_budget


def test_later_window_repeats_system_turn_and_history_with_loss_masked(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    rows = [
        (1, turn_number, role, f"t{turn_number}")
        for turn_number, role in enumerate(roles)
    ]
    windows_df = build_chat_windows(
        make_conversations(spark, rows), 5, 1, count_tokens=lambda _: F.lit(1)
    )
    first, second = windows_df.orderBy("position").collect()
    assert (first.n_tokens, first.n_repeated, len(first.loss_spans)) == (5, 0, 2)
    assert second.text == (
        "<turn system>\nt0</turn>\n<turn assistant>\nt4</turn>\n"
        "<turn user>\nt5</turn>\n<turn assistant>\nt6</turn>\n"
    )
    assert (second.n_repeated, second.loss_spans) == (2, [(second.text.index("t6"), 2)])


def test_long_conversation_is_spread_across_partitions_without_python_udfs(
    spark, capsys
):
    turns_df = (
        session_without_join_optimisations(spark)
        .range(20_000)
        .selectExpr("1 conv_id", "id turn", "'user' role", "'a' text")
    )
    windows_df = build_chat_windows(turns_df, budget=200, history=50)
    windows_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert max_partition_share(windows_df) < 0.2


def test_empty_input_returns_no_windows(spark):
    assert build_chat_windows(make_conversations(spark, [])).isEmpty()
