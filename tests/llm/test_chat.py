"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import lit

from shelfrank.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    audit_conversations,
    format_conversations,
)
from tests.support import collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def compute_expected_digests(turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), turns_digest, len(loss_text), loss_digest


def table(spark, conversations):
    indexed = enumerate(conversations)
    turns = [
        (n, 3 * k - 4, *turn) for n, turns in indexed for k, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(turns, len(turns)), SCHEMA)


def test_segments_have_expected_loss_mask(spark):
    turns = table(spark, [[("user", "hi </s>"), ("assistant", "a\\b")]])
    eos_loss_template = replace(INSTRUCTION_TEMPLATE, learn_closing=True)
    for template in (INSTRUCTION_TEMPLATE, eos_loss_template):
        formatted = format_conversations(turns, template).orderBy("position").collect()
        assert [tuple(segment) for row in formatted for segment in row.segments] == [
            *[("[INST]", False), ("hi <\\/s>", False), ("[/INST]", False)],
            *[("<s>", False), ("a\\\\b", True), ("</s>", template.learn_closing)],
        ]


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *"</s> <s> [INST] [/INST] <<SYS>> [ROLE] [SAYS] < [ /s> \\ $0 é 😀".split(),
        "\n",
        " ",
    ]
    roles = ["user", "assistant", "system", "tool", "[SAYS]\\", "User"]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
            for _ in range(1 + n % 7)
        ]
        for n in range(300)
    ]
    conversations += [[("user", "?"), ("assistant", "</s>")] * 6000]
    conversations += [[("assistant", "\\<s>" * 99_999)]]
    audit = audit_conversations(format_conversations(table(spark, conversations)))
    assert collect_rows(audit, *DIGEST_COLUMNS) == [
        (n, *compute_expected_digests(turns)) for n, turns in enumerate(conversations)
    ]


@pytest.mark.parametrize("turns_per_slice", [1, 5, 1000])
def test_state_machine_accepts_only_valid_role_orders(spark, turns_per_slice):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    role_orders = [
        "".join(order) for n in range(1, 6) for order in product(roles, repeat=n)
    ]
    turns = table(
        spark, [[(roles[letter], "text") for letter in order] for order in role_orders]
    )
    formatted = format_conversations(turns, turns_per_slice=turns_per_slice)
    transitions = {"^s", "^u", "su", "ua", "au", "at", "ta", "tt"}
    assert collect_rows(formatted, "conv_id", "position", "in_order", "valid") == [
        (
            n,
            k,
            f"^{order}"[k : k + 2] in transitions,
            bool(re.fullmatch("s?ua((u|t+)a)*", order)),
        )
        for n, order in enumerate(role_orders)
        for k in range(len(order))
    ]


def test_handles_nulls_ties_duplicates_extra_columns_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(None, 0, "assistant", "twice")] * 2
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("state", lit("mine"))
    assert collect_rows(
        audit_conversations(format_conversations(turns)), *DIGEST_COLUMNS
    ) == [
        (None, *compute_expected_digests([("assistant", "twice")] * 2)),
        (
            1,
            *compute_expected_digests(
                [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
            ),
        ),
    ]
    assert audit_conversations(format_conversations(turns.limit(0))).isEmpty()


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>b"), ("ab", "bc"), ("<", "</>"), ("<\\>", "</>")]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate({"user": Role(*marks, ())}, ("user",))
