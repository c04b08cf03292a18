"""Rule-based quality filtering whose limits adapt to each language and source. Built-in functions only.

The distribution of each signal is kept as a DDSketch (Masson, Rim and Lee, 2019): counts in bins whose bounds grow
geometrically. Such a sketch is a small table, two of them merge by adding counts, and its quantiles have a bounded
relative error and do not depend on the order of the rows. Limits are fences around the quartiles, so a source with
no junk loses nothing, where a cut at a fixed percentile would always take its share.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ratemill.functions.binding import let
from ratemill.llm.frames import NOT_SPACE, array_sum, materialize, unwrap, wrap
from ratemill.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Each bin is this much wider than the one before, which gives quantiles to within 1%.
_BIN_GROWTH_FACTOR = 1.02
_MIN_BIN_VALUE = 1e-6
_GROUP_KEYS = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two measures that is suspect when high, or also when low.

    Most clean texts have none of a signal at all, so its quartiles count as at least `least_spread` apart.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", 0.005),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.17),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class IqrFences:
    """Limits lie `reach` interquartile ranges beyond the quartiles.

    A source's quartiles are averaged with its language's, which weigh as much as `prior_documents` of its own.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 3.0
    prior_documents: int = 30


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice. Sorting the windows' hashes keeps this O(n log n)."""

    def recurring(ordered: Column) -> Column:
        def has_twin(window: Column, index: Column) -> Column:
            return (window.hash == get(ordered, index - 1).hash) | (
                window.hash == get(ordered, index + 1).hash
            )

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return array_sum(gaps)

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        repeated = let(let(sort_array(windows), recurring), covered)
        return when(size(array_distinct(hashes)) < size(hashes), repeated).otherwise(0)

    def window_hash(first: Column, start: Column) -> Column:
        return xxhash64(
            first, *(get(words, start + step) for step in range(1, REPEAT_WINDOW))
        )

    firsts = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return let(transform(firsts, window_hash), count)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the `MEASURES` of each whole text, and `base_failed` if it is too short or mostly repeats itself.

    Words are separated by ASCII white space, and characters are code points. Only lines with a word are counted, and
    a duplicate is equal to an earlier line. A null or empty text measures zero throughout, and so fails.
    """
    text = coalesce("text", lit(""))

    def counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit("[#*$%&|<>]")),
            regexp_count(text, lit(r"\p{Lu}")),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values, strict=True)
            )
        )

    all_words = regexp_extract_all(text, lit(f"{NOT_SPACE}+"), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    measures = let(
        all_words, lambda words: let(all_lines, lambda lines: counts(words, lines))
    )
    counted = wrap(docs, measures=explode(array(measures)))
    results = {name: col("measures")[name] for name in METRIC_COLUMNS}
    repetitive = (
        100 * results["n_repeat_words"] > MAX_REPEATED_PERCENT * results["n_words"]
    )
    return unwrap(
        counted,
        results | {"base_failed": (results["n_words"] < MIN_WORDS) | repetitive},
    )


def _signal_values(signals: Sequence[QualitySignal]) -> Column:
    values = (try_divide(signal.numerator, signal.denominator) for signal in signals)
    return map_from_arrays(
        array(*(lit(signal.name) for signal in signals)), array(*values)
    )


def build_sketches(
    measured: DataFrame, signals: Sequence[QualitySignal] = QUALITY_SIGNALS
) -> DataFrame:
    """Sketch the documents that pass the base rules: (lang, source, signal, bin, count).

    The union of the sketches of two batches is a sketch of both.
    """
    values = measured.filter("NOT base_failed").select(
        *_GROUP_KEYS, explode(_signal_values(signals))
    )
    bin_number = ceil(
        log(greatest("value", lit(_MIN_BIN_VALUE))) / math.log(_BIN_GROWTH_FACTOR)
    )
    return values.groupBy(
        *_GROUP_KEYS, col("key").alias("signal"), bin_number.alias("bin")
    ).count()


def estimate_quartiles(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge all sketches with the same keys and signal, and read off `documents`, `lower` and `upper`."""
    merged = sketches.groupBy(*keys, "signal", "bin").agg(F.sum("count").alias("count"))
    whole = Window.partitionBy(*keys, "signal")
    ranked = merged.withColumn(
        "share", F.sum("count").over(whole.orderBy("bin")) / F.sum("count").over(whole)
    )
    middle = 2 * F.pow(_BIN_GROWTH_FACTOR, "bin") / (_BIN_GROWTH_FACTOR + 1)
    lower, upper = (
        F.min(when(col("share") >= share, middle)) for share in (0.25, 0.75)
    )
    total = F.sum("count").alias("documents")
    return ranked.groupBy(*keys, "signal").agg(
        total, lower.alias("lower"), upper.alias("upper")
    )


def compute_adaptive_limits(
    sketches: DataFrame, fences: IqrFences = IqrFences()
) -> DataFrame:
    """The limits for each language, source and signal: (lang, source, signal, low, high). `low` may be null."""
    language = struct("lang", "signal").alias("language")
    shared = estimate_quartiles(sketches, "lang").select(
        language, struct("lower", "upper").alias("prior")
    )
    groups = lookup_join(
        estimate_quartiles(sketches, *_GROUP_KEYS).select("*", language),
        shared,
        "language",
    )

    trust = col("documents") / (col("documents") + fences.prior_documents)
    lower, upper = (
        trust * col(name) + (1 - trust) * col("prior")[name]
        for name in ("lower", "upper")
    )
    least_spread = coalesce(
        *(
            when(col("signal") == each.name, each.least_spread)
            for each in fences.signals
        )
    )
    margin = fences.reach * greatest(upper - lower, least_spread)
    two_sided = col("signal").isin(
        [each.name for each in fences.signals if each.two_sided]
    )
    low = when(two_sided, lower - margin)
    high = upper + margin
    return groups.select(*_GROUP_KEYS, "signal", low.alias("low"), high.alias("high"))


def apply_limits(
    measured: DataFrame,
    limits: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Add the sorted `failed_signals`, and `kept`. A document of a group without limits has only the base rules."""
    group = struct(*(col(name).alias(name) for name in _GROUP_KEYS))
    in_order = sort_array(collect_list(struct("signal", "low", "high")))
    by_group = limits.groupBy(group.alias("group")).agg(in_order.alias("limits"))
    joined = lookup_join(
        wrap(measured, group=group, values=_signal_values(signals)),
        materialize(by_group),
        "group",
        "left",
    )

    def outside(limit: Column) -> Column:
        value = try_element_at("values", limit.signal)
        return (value < limit.low) | (value > limit.high)

    failed = coalesce(F.filter("limits", outside).signal, array())
    return unwrap(
        joined,
        {
            "kept": ~col("row.base_failed") & (size(failed) == 0),
            "failed_signals": failed,
        },
    )


def apply_quality_rules(docs: DataFrame, fences: IqrFences = IqrFences()) -> DataFrame:
    """Measure all documents, derive limits from all that pass the base rules, and judge each by its group's.

    Returns every row, with the columns of `measure` and `apply_limits` in place of the text. A null language or source
    is a group of its own, repeated rows are each counted, and a value that equals a limit passes. An empty table gives
    an empty result. To keep the texts, call `apply_limits(measure(docs), limits)` with limits derived once.
    """
    measured = materialize(with_text_metrics(docs).drop("text"))
    limits = compute_adaptive_limits(
        materialize(build_sketches(measured, fences.signals)), fences
    )
    return apply_limits(measured, limits, fences.signals)
