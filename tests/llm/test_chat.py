"""Tests for chat training examples. All conversations are synthetic."""

import random

from pyspark.sql import functions as F

from eventlens.llm.chat import prefix_examples, parse_turns, trained_text
from tests.comparison import assert_same_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    messages = (
        "system:Be brief.|user:Hi|assistant:Hé</s>|user:2+2?|assistant:4|user:ok".split(
            "|"
        )
    )
    rows = [(1, turn, *message.split(":")) for turn, message in enumerate(messages)]
    turns_df = spark.createDataFrame(
        [*rows[::-1], (2, 0, "user", "Anyone?")], TURN_SCHEMA
    )
    first_example = r"[SYS]Be brief.[/SYS][INST]Hi[/INST]<s>Hé<\/s></s>"
    second_example = f"{first_example}[INST]2+2?[/INST]<s>4</s>"
    examples_df = prefix_examples(turns_df.selectExpr("*", "0 AS end", "1 AS example"))
    assert_same_rows(
        examples_df.select("conv_id", "example", "text", "loss_start", trained_text()),
        [(1, 0, first_example, 38, "Hé</s>"), (1, 1, second_example, 69, "4")],
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(8)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "SYS]",
        "ROLE]",
        "END]",
        "</s>",
        "\n",
        "😀",
        "$1",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    conversations = {
        conv_id: [
            (
                rng.choice(
                    ["user", "assistant", "system", generate_adversarial_text()]
                ),
                generate_adversarial_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(400)
    }
    conversations[-1] = [("assistant", f"reply {turn}") for turn in range(100)]
    conversations[-2] = [("user", "<s>é " * 100_000), ("assistant", "\\" * 300_000)]
    rows = [
        (conv_id, turn, *message)
        for conv_id in conversations
        for turn, message in enumerate(conversations[conv_id])
    ]
    examples_df = prefix_examples(
        spark.createDataFrame(rows, TURN_SCHEMA), keep_unanswered=True
    )
    turns_col = parse_turns(F.col("text"))
    parsed_df = examples_df.select(
        "conv_id", "example", turns_col, trained_text(), "is_last"
    )

    expected = []
    for conv_id, messages in conversations.items():
        prefix_ends = {
            i for i, (role, _) in enumerate(messages, 1) if role == "assistant"
        } | {len(messages)}
        for example_index, end in enumerate(sorted(prefix_ends)):
            reply = messages[end - 1][1] if messages[end - 1][0] == "assistant" else ""
            expected.append(
                (conv_id, example_index, messages[:end], reply, end == len(messages))
            )
    assert sorted(parsed_df.collect()) == sorted(expected)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, "user", "z"),
        (1, "user", "b"),
        *[(1, "user", "a")] * 2,
        (0, None, None),
    ]
    turns_df = spark.createDataFrame([(None, *row) for row in rows], TURN_SCHEMA)
    examples_df = prefix_examples(turns_df, keep_unanswered=True)
    assert examples_df.select("conv_id", parse_turns(F.col("text"))).collect() == [
        (None, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "z")])
    ]
