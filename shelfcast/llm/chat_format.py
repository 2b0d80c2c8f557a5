"""Turning conversations into training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns are its context, and only
that reply lies under the loss mask. Only SQL functions are used.

A conversation's last example holds all of it, so a conversation has to fit into one value. The
expansion, which grows with the square of its length, is shared among tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import add_optimizer_barrier, null_to_empty

ASSISTANT_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn, and further control strings that no text may smuggle in.

    Inside roles and texts a backslash is doubled, and one is put after the first character of
    each control string. These must therefore be two characters or longer and free of backslashes.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two characters or more and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        openings = [f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls]
        return F.regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """One turn, from a role and a text that are already escaped."""
        start, middle, end = map(
            F.lit, (self.turn_start, self.text_start, self.turn_end)
        )
        return F.concat(start, role, middle, text, end)

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of the original `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.substring_index(body, self.text_start, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(turns, parse_turn)

    def reply(self) -> Column:
        """The original text under an example's loss mask."""
        return self.unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))


def expand_examples(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = True,
    examples_per_task: int = 32,
) -> DataFrame:
    """Rows `conv_id, example, is_last, text, loss_start, loss_length`, one for each reply.

    The loss mask is the span of `loss_length` code points from `loss_start`, counted from 0. With
    `keep_unanswered`, a conversation that does not end in a reply gets one more example with an
    empty mask, so that no turn is lost.

    Every row of `conv_id, turn, role, text` is a turn, repeated ones too. They follow `turn`, with
    nulls last and ties by role and text. A null role or text is empty, and a long one is never cut.
    Rows without `conv_id` form one conversation, other columns are ignored, and an empty table
    gives no examples.
    """
    whole = _render_conversations(conversations, template, keep_unanswered)
    n_examples = F.size("targets")
    whole = whole.withColumn("n_examples", n_examples)
    short = whole.filter(n_examples <= examples_per_task).withColumn("first", F.lit(0))

    # A long conversation is dealt out in shares, each with the turns that its examples need.
    firsts = F.sequence(F.lit(0), n_examples - 1, F.lit(examples_per_task))
    shares = (
        whole.filter(n_examples > examples_per_task)
        .withColumn("first", F.explode(firsts))
        .withColumn(
            "targets", F.slice("targets", F.col("first") + 1, examples_per_task)
        )
        .withColumn(
            "turns", F.slice("turns", 1, F.element_at("targets", -1)["n_turns"])
        )
        .repartition("conv_id", "first")
    )

    examples = short.unionByName(shares).select(
        "*", F.posexplode("targets").alias("n", "target")
    )
    examples = examples.select(
        "conv_id",
        (F.col("first") + F.col("n")).alias("example"),
        (F.col("first") + F.col("n") + 1 == F.col("n_examples")).alias("is_last"),
        F.array_join(F.slice("turns", 1, F.col("target.n_turns")), "").alias("text"),
        "target.loss_length",
    )
    loss_start = F.length("text") - len(template.turn_end) - F.col("loss_length")
    return examples.select(
        "conv_id",
        "example",
        "is_last",
        "text",
        loss_start.alias("loss_start"),
        "loss_length",
    )


def compute_round_trip_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Digests per conversation, from nothing but its examples, to hold against the source rows.

    `turns_sha256` covers role and text of each turn of the last example, each with a line break
    after it. `loss_sha256` and `loss_chars` cover the text under all loss masks, in order.
    """
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
        F.struct("example", template.reply().alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    gathered = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return gathered.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _render_conversations(
    conversations: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Per conversation: its rendered `turns`, and the `targets` at which its examples end."""
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    escaped = F.transform(
        F.sort_array(F.collect_list(turn)),
        lambda t: F.struct(
            *[template.escape(t[part]).alias(part) for part in ("role", "text")]
        ),
    )

    def target(t: Column, n: Column) -> Column:
        is_reply = t["role"] == ASSISTANT_ROLE
        loss_length = (
            F.when(is_reply, F.length(t["text"])).otherwise(0).alias("loss_length")
        )
        wanted = is_reply | (F.lit(keep_unanswered) & (n + 1 == F.size("said")))
        return F.when(wanted, F.struct((n + 1).alias("n_turns"), loss_length))

    gathered = conversations.groupBy("conv_id").agg(escaped.alias("said"))
    return add_optimizer_barrier(
        gathered.select(
            "conv_id",
            F.transform("said", lambda t: template.render(t["role"], t["text"])).alias(
                "turns"
            ),
            F.array_compact(F.transform("said", target)).alias("targets"),
        )
    )
