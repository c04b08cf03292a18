import hashlib

import pytest

from ratemill.llm import corpus, queries
from ratemill.llm.decontamination import SearchConfig, decontaminate, find_contamination
from ratemill.operators.frames import create_local_frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_rows

BENCHMARK_SCHEMA = corpus.TABLE_SCHEMAS["benchmark"]
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEM_WORDS = generate_text(1, 30).split()


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text, pattern=WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = words_of(text, pattern=WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids, key=lambda item_id: -1 if item_id is None else item_id
        )


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_bytes=500, block_bytes=200)]
)
def test_finds_all_benchmark_matches(spark, search):
    items = [
        (10, " ".join(BENCHMARK_ITEM_WORDS)),
        (9, " ".join(BENCHMARK_ITEM_WORDS[5:20])),
        (9, "ONE"),
        (2, "Ärger"),
    ]
    items += [(None, "b c"), (3, None), (4, "?!")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(BENCHMARK_ITEM_WORDS[:9]),
        " ".join(BENCHMARK_ITEM_WORDS[9:18]),
        ",\n".join(BENCHMARK_ITEM_WORDS[3:14]).upper(),
        "one " * 3000,
    ]
    texts += [
        f"{generate_text(2, 30_000)} {' '.join(BENCHMARK_ITEM_WORDS[20:])}",
        " ".join(BENCHMARK_ITEM_WORDS[:12] + ["gap"] + BENCHMARK_ITEM_WORDS[12:]),
    ]
    rows = [*enumerate(texts), (None, "one"), (3, "one")]
    docs_df = documents(spark, rows, "before", "spans")
    result_df = find_contamination(
        docs_df, create_local_frame(spark, items * 2, BENCHMARK_SCHEMA), search
    )
    expected = [(*row, "before") for row in brute_force_contamination(rows, items)]
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "before"), expected
    )


def test_removes_merged_spans_and_preserves_other_content(spark):
    passage = " ".join(BENCHMARK_ITEM_WORDS)
    rows = [
        (1, f"Été \U0001f600: {passage}. Fin; {passage} {passage}"),
        (2, f"({passage})"),
        (3, "clean"),
        (4, None),
    ]
    benchmark_df = create_local_frame(spark, [(1, passage)], BENCHMARK_SCHEMA)
    cleaned_df = decontaminate(
        documents(spark, rows, "n_words"), benchmark_df, marker="_"
    )
    assert_rows(
        cleaned_df,
        [
            (1, "Été \U0001f600: _. Fin; _", "n_words"),
            (3, "clean", "n_words"),
            (4, None, "n_words"),
        ],
    )


def test_handles_empty_inputs(spark):
    empty_benchmark_df = create_local_frame(spark, [], BENCHMARK_SCHEMA)
    assert_rows(
        find_contamination(documents(spark, [(1, "a b")]), empty_benchmark_df),
        [(1, "a b", 2, 0, [], [])],
    )
    assert find_contamination(
        documents(spark, []), create_local_frame(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_matches_brute_force_on_sample_data(spark, sample):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    items = read_sample_rows(sample, "benchmark", "item_id", "text")
    expected = [
        (doc_id, n_words, n_hit, len(ids), hash_ids(ids), n_hit > 0)
        for doc_id, n_words, n_hit, ids in brute_force_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, sample).drop("spans"), expected)
