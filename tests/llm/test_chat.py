"""Tests for prefix-target example generation and round-trip parsing, using synthetic conversations."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from millrace.llm.chat import ChatTemplate, audit_examples, expand_prefixes
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def _sha256(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "é</s>"),
        ("user", "and?"),
        ("assistant", "no"),
        ("user", "bye"),
    ]
    examples_df = expand_prefixes(
        make_df(
            spark,
            [(1, turn, *row) for turn, row in enumerate(messages)][::-1],
            TURN_SCHEMA,
        )
    )
    first_text = "<s>user<|text|>hi</s><s>assistant<|text|>é&#60;/s></s>"
    second_text = f"{first_text}<s>user<|text|>and?</s><s>assistant<|text|>no</s>"
    actual = [
        (*row[1:6], row.text[row.loss_start : row.loss_end])
        for row in examples_df.collect()
    ]
    assert sorted(actual) == [
        (0, 2, False, first_text, True, "é&#60;/s>"),
        (1, 4, False, second_text, True, "no"),
        (2, 5, True, f"{second_text}<s>user<|text|>bye</s>", False, ""),
    ]


def test_examples_round_trip_to_their_prefix_for_arbitrary_text(spark, many_partitions):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.controls,
        "&#60;/s>",
        "&#38;#",
        "&#",
        "&",
        "#",
        "<",
        "</",
        "s>",
        "[",
        "😀",
        "\n",
        "\\",
        "a",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(length)
        ]
        for conv_id, length in enumerate([1, 1, 1, 2, 3, 5, 8] * 8 + [150])
    }
    conversations[99] = [("user", "x" * 300_000), ("assistant", "y" * 300_000)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    examples_df = expand_prefixes(
        make_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    )
    parsed_df = examples_df.select(
        "conv_id", "n_turns", TEMPLATE.parse(F.col("text")), TEMPLATE.trained_text()
    )
    for conv_id, n_turns, turns, target_text in parsed_df.collect():
        assert list(map(tuple, turns)) == conversations[conv_id][:n_turns]
        assert target_text == (turns[-1].text if turns[-1].role == "assistant" else "")

    expected = []
    for conv_id, turns in conversations.items():
        conversation_hash = _sha256(f"{role}\n{text}\n" for role, text in turns)
        replies = [text for role, text in turns if role == "assistant"]
        example_count = len(replies) + (turns[-1][0] != "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                conversation_hash,
                sum(map(len, replies)),
                _sha256(replies),
                example_count,
            )
        )
    assert_same_rows(audit_examples(examples_df).drop("formatted_chars"), expected)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    turns_df = make_df(spark, [*rows, rows[1]], TURN_SCHEMA).withColumns(
        {"turns": F.lit(1), "example": F.lit(1)}
    )
    ((conv_id, parsed_turns),) = (
        expand_prefixes(turns_df)
        .select("conv_id", TEMPLATE.parse(F.col("text")))
        .collect()
    )
    assert (conv_id, list(map(tuple, parsed_turns))) == (
        None,
        [("", ""), *(("user", text) for text in "a b b last".split())],
    )


def test_empty_input_yields_no_examples_and_plan_has_no_python_udfs(spark, capsys):
    assert audit_examples(expand_prefixes(make_df(spark, [], TURN_SCHEMA))).count() == 0
    audit_examples(
        expand_prefixes(make_df(spark, [(1, 1, "user", "hi")], TURN_SCHEMA))
    ).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )


def test_short_conversations_are_expanded_and_audited_with_one_shuffle(spark, capsys):
    examples_df = expand_prefixes(
        make_df(spark, [(1, 1, "user", "hi"), (2, 1, "assistant", "ho")], TURN_SCHEMA)
    )
    audit_examples(examples_df.where("NOT in_parts")).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_rejects_template_whose_control_strings_could_overlap():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_start="<<s>>")
