from collections import Counter

import numpy as np
import pytest

from ratemill.llm import queries
from ratemill.llm.quality_rules import (
    apply_quality_rules,
    estimate_quartiles,
    build_sketches,
)
from ratemill.operators.frames import create_local_frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    run_reference_query,
    with_extra_columns,
    words_of,
)
from tests.support import assert_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text):
    words = words_of(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_computes_edge_case_metrics_and_applies_per_source_thresholds(
    spark, built_in_only
):
    unique_words = [f"u{index}" for index in range(45)]
    half_repeated = " ".join(unique_words + unique_words[:15])
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        f"{half_repeated} u15",
        generate_text(1, 30_000, 9),
    ]
    rows = [(index, text, None, None) for index, text in enumerate(texts)] + [
        (None, "a a a a", "en", None)
    ] * 2
    # The synthetic markup is typical for one source and an outlier in the other.
    markup_texts = [generate_text(seed, 80).replace("a ", "a| ") for seed in range(301)]
    rows += [(100 + seed, markup_texts[seed], "en", "tables") for seed in range(300)]
    rows += [
        (1000 + seed, generate_text(seed, 80), "en", "essays") for seed in range(300)
    ]
    rows += [(99, markup_texts[300], "en", "essays")]
    conflicting_columns = ("row", "group", "value", "a.b", "kept", "n_words")
    docs = with_extra_columns(
        create_local_frame(spark, rows, DOCUMENTS_SCHEMA).coalesce(2),
        *conflicting_columns,
    )

    result = built_in_only(apply_quality_rules(docs)).toArrow()
    assert_rows(
        result.select(BASE_COLUMNS),
        [(row[0], *compute_base_metrics(row[1])) for row in rows],
    )
    assert set(collect_rows(result.select(["row", "group", "value", "a.b"]))) == {
        ("row", "group", "value", "a.b")
    }
    result = result.to_pandas().set_index("doc_id")
    assert not result["kept"][result["base_failed"]].any() and result["kept"][9]
    assert list(result["failed_signals"][99]) == ["symbols"] and not result["kept"][99]
    assert result["kept"][result.index >= 100].all()


def test_merged_sketches_estimate_global_quartiles(spark):
    count_exprs = "id AS word_chars, 100 AS n_words, 0 AS n_symbols, 0 AS n_capitals, 0 AS n_dup_lines, 0 AS n_repeat_words"
    other_exprs = (
        "1 AS n_lines, false AS base_failed, 'en' AS lang, string(id % 3) AS source"
    )
    metrics = spark.range(1, 1001, 1, 2).selectExpr(
        *count_exprs.split(", "), *other_exprs.split(", ")
    )
    merged = build_sketches(metrics.where("word_chars < 400")).union(
        build_sketches(metrics.where("word_chars >= 400"))
    )
    quartiles = (
        estimate_quartiles(merged, "lang").where("signal = 'word_length'").first()
    )
    assert quartiles.documents == 1000 and (
        quartiles.lower,
        quartiles.upper,
    ) == pytest.approx((2.5, 7.5), rel=0.01)


def test_empty_input(spark):
    assert apply_quality_rules(
        create_local_frame(spark, [], DOCUMENTS_SCHEMA)
    ).isEmpty()


def test_sample_metrics_match_reference_and_thresholds_reject_only_low_quality(
    spark, sample
):
    result = queries.quality_verdicts(spark, sample).toArrow()
    assert_rows(
        result.select(BASE_COLUMNS),
        collect_rows(run_reference_query(sample, "text_measures")),
    )
    labels = dict(read_sample_rows(sample, "labels", "doc_id", "quality"))
    passed = [row for row in result.to_pylist() if not row["base_failed"]]
    bad_keep_rate, good_keep_rate = (
        np.mean([row["kept"] for row in passed if labels.get(row["doc_id"]) == label])
        for label in (0, 1)
    )
    assert bad_keep_rate <= 0.02 and good_keep_rate >= 0.98
