"""Format pairs of conversations for preference training: one prompt and two masked completions.

Built-in functions only. Both sides meet in one shuffle, in parts of a bounded number of turns, so no task has to
hold a conversation of unbounded length. A turn that a task reads on both sides is shuffled once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratemill.llm.frames import broadcast_if_small, materialize

SIDES = ("chosen", "rejected")
_LOSS_MASK_DDL = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `before_role`, its role, `after_role`, its text, `end` and `separator`. The default is ChatML.

    The loss counts the text and the `end` of each completion turn whose role is `trained_role`.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        closing = lit(self.end + self.separator)
        return array_join(
            transform(
                turns, lambda turn: concat(self._header(turn), turn.text, closing)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """The half-open ranges of code points in `render(turns)` that the loss counts."""

        def advance(state: Column, turn: Column) -> Column:
            start = state.position + length(self._header(turn))
            end = start + length(turn.text) + len(self.end)
            longer = array_append(
                state.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, longer).otherwise(state.spans)
            return struct(
                (end + len(self.separator)).alias("position"), spans.alias("spans")
            )

        nothing = struct(
            lit(0).cast("long").alias("position"),
            array().cast(_LOSS_MASK_DDL).alias("spans"),
        )
        return aggregate(turns, nothing, advance).spans


def _normalise_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Each turn of a pair as (conv_id, part, side, message), with its nulls filled in."""
    turn = coalesce(col("turn").cast("long"), lit(0))
    role = coalesce("role", lit("unknown"))
    text = coalesce("text", lit(""))
    message = struct(turn.alias("turn"), role.alias("role"), text.alias("text")).alias(
        "message"
    )
    paired = turns.filter(col("conv_id").isNotNull() & col("side").isin(*SIDES))
    return paired.select(
        "conv_id", floor(turn / part_turns).alias("part"), "side", message
    )


def _align_sides(messages: DataFrame) -> DataFrame:
    """For each pair and part: both sides' turns in order, how many of them are `common`, and whether it `forks`."""

    def turns_of(side: str) -> Column:
        return F.filter(
            "messages", lambda message: array_contains(side, xxhash64(message))
        ).alias(side)

    hashes = (
        collect_set(when(col("side") == side, xxhash64("message"))).alias(side)
        for side in SIDES
    )
    either = sort_array(collect_set("message")).alias("messages")
    parts = (
        messages.groupBy("conv_id", "part")
        .agg(either, *hashes)
        .select("conv_id", "part", *map(turns_of, SIDES))
    )

    agree = zip_with(
        *SIDES,
        lambda left, right: left.role.eqNullSafe(right.role)
        & left.text.eqNullSafe(right.text),
    )
    common = (array_position(array_append(agree, False), False) - 1).cast("int")
    return parts.withColumns({"common": common, "forks": array_contains(agree, False)})


def _first_divergent_parts(messages: DataFrame) -> DataFrame:
    """The first part that forks, of the pairs that have several. Only those pairs' texts are compared for this."""
    row_bytes = 64 + octet_length(col("conv_id").cast("string"))
    long_pairs = broadcast_if_small(
        materialize(messages.filter("part != 0").select("conv_id").distinct()),
        row_bytes,
    )
    forking = _align_sides(messages.join(long_pairs, "conv_id", "left_semi")).filter(
        "forks"
    )
    return broadcast_if_small(
        materialize(forking.groupBy("conv_id").agg(F.min("part").alias("fork"))),
        row_bytes,
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Pair two tables of (conv_id, turn, role, text) by `conv_id`, and render each pair.

    `prompt` is the longest common prefix of turns, by role and text. `chosen` and `rejected` are what follows it on
    each side, with the ranges to train on in `chosen_mask` and `rejected_mask`. There are also the three numbers of
    turns, and `trainable`, which says that both masks have a range. Turns are numbered from 0, and each `part_turns`
    numbers make one row: an ordinary pair is the single `part` 0, and the texts of a longer one are those of its parts
    end to end, provided that its sides number their turns alike.

    Equal conversations are all prompt, and a missing side is an empty completion. A null text is empty, a null role
    is "unknown", and a null turn is 0. Repeated rows count once, and different rows with one turn number are ordered
    by role and text. A row without a `conv_id` belongs to no pair. Texts are rendered whole and verbatim, other
    columns are ignored, and empty tables give an empty result.
    """
    one, other = (
        rows.select("conv_id", lit(side).alias("side"), "turn", "role", "text")
        for side, rows in zip(SIDES, (chosen, rejected))
    )
    return format_sides(one.unionByName(other), template, part_turns)


def format_sides(
    both: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """`format_preferences` for one table whose `side` is "chosen" or "rejected"; rows of any other side are ignored.

    Where a pair's sides are stored together, this shuffles their equal turns once.
    """
    messages = _normalise_turns(both, part_turns)
    parts = _align_sides(messages).join(
        _first_divergent_parts(messages), "conv_id", "left"
    )

    in_prompt = when(col("part") > col("fork"), 0).otherwise(col("common"))
    after_prompt = (
        F.slice(side, in_prompt + 1, size(side)).alias(f"{side}_turns")
        for side in SIDES
    )
    split = parts.select(
        "conv_id",
        "part",
        F.slice("chosen", 1, in_prompt).alias("prompt_turns"),
        *after_prompt,
    )
    turns = {name: col(f"{name}_turns") for name in ("prompt", *SIDES)}
    rendered = split.select(
        "conv_id",
        "part",
        *(template.render(turns[name]).alias(name) for name in turns),
        *(template.mask(turns[side]).alias(f"{side}_mask") for side in SIDES),
        *(size(turns[name]).cast("long").alias(f"n_{name}_turns") for name in turns),
    )
    return rendered.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )
