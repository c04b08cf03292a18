"""Delete runs of lines that occurred earlier in the corpus, found by winnowing. Built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the least line hash of every window, so two occurrences of a
run as long as a window are guaranteed a fingerprint on the same line. Only fingerprints that recur are looked at
again. Each is extended to the lines on both sides, and joined with the first position that has the same extension.
That takes one row per occurrence, where joining all positions of a common line would take one per pair.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ratemill.functions.binding import let
from ratemill.llm.frames import (
    NOT_SPACE,
    SPACE,
    Workspace,
    array_sum,
    broadcast_if_small,
    document_key,
    materialize,
    unwrap,
    wrap,
)
from ratemill.operators.frames import with_column_computed_once
from ratemill.operators.joins import lookup_join

_WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class WinnowingConfig:
    """A repeated run of lines is deleted if it has at least `min_lines` lines or at least `min_words` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self):
        if self.min_lines < 1 or self.min_words < 1:
            raise ValueError("A run needs at least one line and one word.")

    def counts(self, run: Column) -> Column:
        """Whether a run is long enough to be deleted."""
        return (F.size(run) >= self.min_lines) | (
            array_sum(run.words) >= self.min_words
        )


def _hash_lines(text: Column, rule: WinnowingConfig) -> Column:
    """The (number, hash, words) of each line that is not blank. Words are counted only as far as they matter."""

    def trimmed(line: Column, number: Column) -> Column:
        return struct(
            number.alias("number"), btrim(line, lit(_WHITESPACE)).alias("content")
        )

    def hashed(line: Column) -> Column:
        words = F.size(split(line.content, f"{SPACE}+", rule.min_words))
        return struct(
            line.number.alias("number"),
            xxhash64(line.content).alias("hash"),
            words.alias("words"),
        )

    return transform(
        F.filter(
            transform(split(text, "\n"), trimmed), lambda line: line.content != ""
        ),
        hashed,
    )


def winnow(lines: Column, rule: WinnowingConfig) -> Column:
    """The places of the fingerprints among some hashed lines: the leftmost minimum of each window, and all long lines.

    A run that is shorter than a window but has `min_words` words must hold one of those long lines.
    """

    def least(_: Column, start: Column) -> Column:
        window = F.slice(lines, start + 1, rule.min_lines).hash
        return when(
            F.size(window) == rule.min_lines,
            start + array_position(window, array_min(window)) - 1,
        )

    def if_long(line: Column, place: Column) -> Column:
        return when(line.words * (rule.min_lines - 1) >= rule.min_words, place)

    return array_compact(
        array_union(
            transform(lines, least).cast("array<int>"), transform(lines, if_long)
        )
    )


def _extract_fingerprints(hashed: DataFrame, rule: WinnowingConfig) -> DataFrame:
    """A row per fingerprint: its `hash`, the lines `around` it, and its `place` among those."""
    lines = col("lines")

    def with_neighbours(place: Column) -> Column:
        before = F.least(place, lit(rule.min_lines - 1))
        around = F.slice(lines, place - before + 1, before + rule.min_lines)
        return struct(
            get(lines, place).hash.alias("hash"),
            before.alias("place"),
            around.alias("around"),
        )

    return hashed.select("key", inline(transform("selected", with_neighbours)))


def _expand_to_candidate_runs(
    fingerprints: DataFrame, rule: WinnowingConfig
) -> DataFrame:
    """Grow each fingerprint both ways into every run of up to a window that counts: (run, position, numbers).

    Longer repeats are chains of these. A run is left out where two shorter ones that count already cover it.
    """
    shapes = [
        (before, size)
        for size in range(1, rule.min_lines + 1)
        for before in range(size)
    ]
    start = col("place") - col("shape")[0]
    size = col("shape")[1]
    grown = fingerprints.select(
        "*", explode(lit([list(shape) for shape in shapes])).alias("shape")
    )
    fitting = when(
        (start >= 0) & (start + size <= F.size("around")),
        F.slice("around", start + 1, size),
    )
    run = col("lines")
    covered = rule.counts(F.slice(run, 1, F.size(run) - 1)) & rule.counts(
        F.slice(run, 2, F.size(run))
    )
    needed = when(run.isNotNull(), rule.counts(run) & ~covered)
    position = struct("key", array_min(run.number).alias("first_line"))
    runs = with_column_computed_once(grown, "lines", fitting).filter(needed)
    return runs.select(xxhash64(run.hash), position, run.number).toDF(
        "run", "position", "numbers"
    )


def _find_repeated_lines(docs: DataFrame, rule: WinnowingConfig) -> DataFrame:
    """Store the `removed` line numbers of each document `key` that has any."""
    with Workspace(docs.sparkSession) as work:
        keyed = docs.select(document_key().alias("key"), "text")
        lines = with_column_computed_once(
            keyed, "lines", _hash_lines(col("text"), rule)
        )
        hashed = work.keep(
            lines.select("key", "lines", winnow(col("lines"), rule).alias("selected"))
        )
        selected = hashed.select(
            explode(transform("selected", lambda place: get("lines", place).hash))
        )
        recurring = work.keep(
            selected.toDF("hash")
            .groupBy("hash")
            .count()
            .filter("count > 1")
            .select("hash")
        )
        matches = _extract_fingerprints(hashed, rule).join(
            recurring, "hash", "left_semi"
        )
        runs = work.keep(_expand_to_candidate_runs(matches, rule))
        firsts = runs.groupBy("run").agg(
            F.min("position").alias("first"), count("*").alias("occurrences")
        )
        later = lookup_join(runs, firsts.filter("occurrences > 1"), "run").filter(
            "position > first"
        )
        numbers = flatten(collect_set("numbers"))
        return materialize(
            later.groupBy("position.key").agg(
                sort_array(array_distinct(numbers)).alias("removed")
            )
        )


def _with_repeats_removed(docs: DataFrame, rule: WinnowingConfig) -> DataFrame:
    """Wrapped documents with their `removed` line numbers, or null, and the `rest` of their text."""

    def others(lines: Column) -> Column:
        numbers = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(numbers, lambda number: get(lines, number)), "\n")

    repeats = broadcast_if_small(
        _find_repeated_lines(docs, rule), 100 + 4 * F.size("removed")
    )
    rest = when(col("removed").isNull(), col("row.text")).otherwise(
        let(split("row.text", "\n"), others)
    )
    return with_column_computed_once(
        wrap(docs, key=document_key()).join(repeats, "key", "left"), "rest", rest
    )


def remove_repeated_lines(
    docs: DataFrame, rule: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Cut from each `text` the runs that occurred earlier, and add their line numbers, from 0, as `removed_lines`.

    Earlier means in a document with a smaller `doc_id`, or further up in the same one, so every line stays where it
    first occurs. Null ids come last, and a hash of the text orders equal ids. Rows with the same id and text are one
    document and get the same result. Lines are compared by a 64-bit hash, without white space at their ends. Blank
    lines neither break a run nor are removed. Every row is returned: a null or empty text unchanged, and a long one
    searched whole. An empty table gives an empty result.
    """
    results = {"text": col("rest"), "removed_lines": coalesce("removed", array())}
    return unwrap(_with_repeats_removed(docs, rule), results)


def deduplicate_lines(
    docs: DataFrame, rule: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """The documents as `remove_repeated_lines` leaves them, with no new column, and without those that it empties."""
    left = _with_repeats_removed(docs, rule).filter(
        col("removed").isNull() | col("rest").rlike(NOT_SPACE)
    )
    return unwrap(left, {"text": col("rest")})
