"""Test chat template formatting and parsing. All conversation turns are synthetic."""

import random
import re
from collections import defaultdict

from pyspark.sql.functions import col

from beatbook.llm import chat
from tests.helpers import get_query_plan
from tests.llm.corpus import generate_text, table


def test_template_merges_adjacent_turns_and_marks_assistant_loss_spans(spark):
    turns = [
        (1, 3, "assistant", "c"),
        (1, 1, "user", "a</s>"),
        (1, 2, "assistant", "\U0001f6b2 [INST]"),
    ]
    formatted_df = chat.format_conversations(table(spark, "conversations", turns))
    (row,) = formatted_df.collect()
    assert (row.conv_id, row.part, row.is_whole) == (1, 0, True)
    assert (
        row.text
        == "<|user|>\na<\\/s></s>\n<|assistant|>\n\U0001f6b2 [\\INST]\n<|/|>\nc</s>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "\U0001f6b2 [\\INST]",
        "c",
    ]
    assert not re.search("Python|Arrow|Pandas", get_query_plan(formatted_df))


def test_adversarial_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        *"<[|>/\\\ns$ é",
        "</s>",
        "<s>",
        "INST]",
        "[/INST]",
        "<|user|>\n",
        chat.TURN_BREAK,
        chat.MESSAGE_END,
    ]
    roles = ["user", "assistant", "assistant", None, "", "/", "a b|>\n</s>\n+%"]
    turns = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-2, 6)]),
            rng.choice(roles),
            text,
        )
        for text in [None, "", generate_text(1, 40_000)]
        + ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(400)]
    ]
    turns += turns[-20:] + [
        (99, turn, rng.choice(roles), str(turn)) for turn in [*range(-9, 500), 10**18]
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    formatted_df = chat.format_conversations(
        table(spark, "conversations", turns), part_turns=12
    )
    text, spans = col("text"), col("loss_spans")
    parsed_df = formatted_df.select(
        "conv_id", "part", chat.parse_turns(text), chat.masked_text(text, spans)
    )
    actual = defaultdict(list)
    masked = defaultdict(str)
    for conv_id, _, part_turns, part_masked in sorted(
        parsed_df.collect(), key=lambda row: row.part
    ):
        assert len(part_turns) <= 12
        actual[conv_id] += map(tuple, part_turns)
        masked[conv_id] += part_masked
    assert actual == expected
    assert masked == {
        key: "".join(text for role, text in conv_turns if role == "assistant")
        for key, conv_turns in actual.items()
    }


def test_turns_with_duplicate_numbers_are_split_into_full_parts(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(chat, "_COPIES_PER_RUN", 7)
    texts = [f"{i:02}" for i in range(45)] + ["same"] * 50
    turns_df = table(
        spark, "conversations", [(None, None, "user", text) for text in texts]
    )
    parts_df = chat.format_conversations(turns_df, part_turns=10).select(
        "part", chat.parse_turns(col("text"))["text"]
    )
    assert dict(parts_df.collect()) == {
        part: texts[10 * part : 10 * part + 10] for part in range(10)
    }


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(table(spark, "conversations", [])).collect() == []
