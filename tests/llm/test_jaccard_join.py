import random

import pytest

from ratemill.llm import queries
from ratemill.llm.jaccard_join import (
    JaccardJoinConfig,
    deduplicate_by_similarity,
    find_similarity_classes,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_query,
    words_of,
)
from tests.support import assert_rows, collect_rows


def brute_force_jaccard_clusters(rows):
    doc_words = [words_of(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in doc_words
    ]
    adjacency = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and 100 * len(left & right) >= 75 * len(left | right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while (
            frontier := set().union(*(adjacency[node] for node in component))
            - component
        ):
            component |= frontier
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[index]), min(ids, default=None), len(
            adjacency[index]
        )


def make_near_duplicate_corpus():
    rng = random.Random(0)
    unique_words = [f"n{index}" for index in range(400)]

    def replace_random_words(text, n_edits):
        words = text.split()
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = f"edit{rng.randrange(50)}"
        return " ".join(words)

    near_duplicates = [
        replace_random_words(generate_text(1, 120), rng.randrange(4)) for _ in range(70)
    ]
    transitive_chain = [
        " ".join(unique_words[start : start + 74]) for start in range(100, 300, 10)
    ]
    threshold_cases = [" ".join(unique_words[:size]) for size in (34, 44, 58)]
    mostly_boilerplate = [
        f"{generate_text(2, 60)} {generate_text(100 + size, size)}"
        for size in range(1, 25)
    ]
    long_pair = [
        generate_text(3, 25_000),
        replace_random_words(generate_text(3, 25_000), 300),
    ]
    singletons = [generate_text(seed, 30) for seed in range(200, 220)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *near_duplicates,
        *transitive_chain,
        *threshold_cases,
        *mostly_boilerplate,
        *long_pair,
        *singletons,
    ]
    texts += [generate_text(4, 40)] * 60
    rows = list(enumerate(rng.sample(texts, len(texts))))
    return (
        rows
        + rows[:5]
        + [
            (None, near_duplicates[0]),
            (None, "nameless"),
            (7, "an id that another text has too"),
        ]
    )


def test_clusters_and_edge_counts_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    small_batch_config = JaccardJoinConfig(
        group_documents=4, task_links=300, shard_bytes=20_000, bucket_keys=9_000
    )
    assert_rows(
        find_similarity_classes(
            documents(spark, rows, "key", "node"), small_batch_config
        ),
        brute_force_jaccard_clusters(rows),
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    expected_rows = [(1, text), (4, other_text), (5, None), (6, ""), (7, "")]
    duplicate_rows = [
        (2, text.upper()),
        (3, f"{text} more"),
        (None, text),
        (4, other_text),
        (4, other_text),
    ]
    result_df = deduplicate_by_similarity(
        documents(spark, duplicate_rows + expected_rows, "row", "key")
    )
    assert result_df.columns == ["doc_id", "text", "row", "key"]
    assert_rows(result_df, [(*row, "row", "key") for row in expected_rows])


def test_handles_empty_input(spark):
    assert find_similarity_classes(documents(spark, [])).isEmpty()


def test_matches_reference_query_on_sample_data(spark, sample):
    assert_rows(
        queries.near_duplicate_classes(spark, sample),
        collect_rows(run_reference_query(sample, "near_duplicate_classes")),
    )


def test_rejects_zero_similarity_threshold():
    with pytest.raises(ValueError, match="percent"):
        JaccardJoinConfig(percent=0)
