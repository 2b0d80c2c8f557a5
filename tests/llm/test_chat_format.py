import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.chat_format import (
    ChatTemplate,
    expand_examples,
    compute_round_trip_digests,
)
from tests.llm.corpora import in_order, generate_text, with_conflicting_columns
from tests.support import table, to_sorted_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()

# All chat turns in this file are synthetic test data.
CHAT = [
    (1, 3, "assistant", "4"),
    (1, 0, "user", "Hi"),
    (1, 4, "user", "Bye"),
    (1, 2, "user", "2+2?"),
    (1, 1, "assistant", "Hé</s>"),
]


def test_each_reply_becomes_example_with_prior_turns_as_context(spark):
    examples = expand_examples(table(spark, SCHEMA, CHAT), keep_unanswered=False)
    first = "<s>user<|text|>Hi</s><s>assistant<|text|>Hé<\\/s></s>"
    second = first + "<s>user<|text|>2+2?</s><s>assistant<|text|>4</s>"
    assert to_sorted_tuples(
        examples, "example", "text", "loss_start", "loss_length"
    ) == [
        (0, first, first.index("Hé"), 7),
        (1, second, second.index("4"), 1),
    ]


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[turn]", "(*)", "[end]\n", ())]
)
def test_conversations_round_trip_through_examples(spark, template):
    rng = random.Random(1)
    fragments = [*template.controls, "\\", "<", "/s>", "$1", "\n", "é😀", "ok"]
    roles = ["user", "assistant", "assistant", "system", None, "</s>assistant"]

    def random_message():
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=9))] * 6])

    turn_counts = {n: rng.randint(1, 7) for n in range(60)} | {60: 150, None: 3}
    rows = [
        (n, turn, rng.choice(roles), random_message())
        for n in turn_counts
        for turn in range(turn_counts[n])
    ]
    rows += [
        rows[0],
        (2, None, "user", "late"),
        (3, 0, "user", "tie"),
        (61, 0, "user", "alone"),
    ]
    rows += [(62, 0, "assistant", generate_text(1, 30_000))]

    def expected_digests(conv_id):
        turns = in_order(
            (t, role or "", text or "") for c, t, role, text in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    conversations = with_conflicting_columns(
        table(spark, SCHEMA, rows), "turns", "example"
    )
    actual = compute_round_trip_digests(
        expand_examples(conversations, template, examples_per_task=4), template
    )
    assert to_sorted_tuples(actual, *actual.columns[:5]) == in_order(
        map(expected_digests, {row[0] for row in rows})
    )


def test_escaped_text_contains_no_control_strings(spark):
    text = "".join(TEMPLATE.controls) + "<<s>\\</s><</s>s>"
    escaped = spark.range(1).select(TEMPLATE.escape(F.lit(text))).first()[0]
    assert not any(control in escaped for control in TEMPLATE.controls)


def test_rejects_unescapable_markers():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="\n")


def test_empty_input_returns_no_examples(spark):
    assert compute_round_trip_digests(
        expand_examples(table(spark, SCHEMA, []))
    ).isEmpty()
