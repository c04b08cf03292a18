import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ratemill.llm import queries
from ratemill.llm.language_model import SamplerConfig, score_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    run_reference_query,
    words_of,
)
from tests.support import assert_rows, collect_rows

BOUNDARY_TOKEN = " "


class ChineseRestaurantSampler:
    """Reference Chinese restaurant process sampler that updates one customer (token) at a time."""

    def __init__(self, prior, parent=None, uniform=0.0):
        self.prior = prior
        self.parent = parent
        self.uniform = uniform
        self.tables = defaultdict(list)
        self.customers = 0
        self.n_tables = 0

    def weights(self, word):
        base_prob = self.parent.probability(word) if self.parent else self.uniform
        table_weights = [size - self.prior.discount for size in self.tables[word]]
        return [*table_weights, self.prior.opening_weight(self.n_tables) * base_prob]

    def probability(self, word):
        return sum(self.weights(word)) / (self.prior.strength + self.customers)

    def move(self, word, delta, rng):
        weights = self.weights(word) if delta > 0 else self.tables[word]
        sizes, [table] = [*self.tables[word], 0], rng.choices(
            range(len(weights)), weights
        )
        table_count_changed = 0 in (sizes[table], sizes[table] + delta)
        sizes[table] += delta
        self.tables[word], self.customers = [
            size for size in sizes if size
        ], self.customers + delta
        self.n_tables += delta * table_count_changed
        if table_count_changed and self.parent:
            self.parent.move(word, delta, rng)


def extract_bigrams(text):
    return list(pairwise([BOUNDARY_TOKEN, *words_of(text), BOUNDARY_TOKEN]))


def score_sequentially(train_texts, texts, config):
    rng = random.Random(0)
    train_bigrams = [bigram for text in train_texts for bigram in extract_bigrams(text)]
    root = ChineseRestaurantSampler(
        config.root, uniform=1 / (len({word for _, word in train_bigrams}) + 1)
    )
    contexts = defaultdict(lambda: ChineseRestaurantSampler(config.contexts, root))
    probs = Counter()
    eval_bigrams = {bigram for text in texts for bigram in extract_bigrams(text)}
    for sweep in range(40):
        for context, word in train_bigrams:
            if sweep:
                contexts[context].move(word, -1, rng)
            contexts[context].move(word, 1, rng)
        if sweep >= 20:
            probs.update(
                {
                    (context, word): contexts[context].probability(word) / 20
                    for context, word in eval_bigrams
                }
            )
    return [
        sum(math.log10(probs[bigram]) for bigram in extract_bigrams(text))
        for text in texts
    ]


def generate_markov_corpus(rng, n_words):
    """Generate text from a Markov chain in which each word has two likely successors."""
    words = [rng.randrange(40)]
    while len(words) < n_words:
        words.append((words[-1] + rng.choice([1, 1, 1, 7, 7, rng.randrange(40)])) % 40)
    return " ".join(f"w{word}" for word in words)


def test_scores_match_sequential_sampler(spark):
    rng = random.Random(1)
    train_texts = (
        [generate_markov_corpus(rng, 50) for _ in range(40)] + EDGE_CASE_TEXTS + ["one"]
    )
    fluent_text = generate_markov_corpus(rng, 200)
    texts = [
        *train_texts,
        fluent_text,
        " ".join(rng.sample(fluent_text.split(), 200)),
        "never seen",
        generate_markov_corpus(rng, 30_000),
    ]
    rows = [
        (index if index < len(train_texts) else None, text)
        for index, text in enumerate(texts)
    ]
    docs = documents(spark, rows, "trained", "weight", "score")
    scored = score_documents(
        docs, col("doc_id") >= 0, shard_bytes=3000, bucket_keys=6000
    ).collect()

    counts = Counter(word for text in train_texts for _, word in extract_bigrams(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for (doc_id, text), score in zip(
        rows, score_sequentially(train_texts, texts, SamplerConfig())
    ):
        token_counts = [counts[word] for _, word in extract_bigrams(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                doc_id is not None,
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                score,
                counts.total(),
            )
        )
    ordered = (
        sorted(results, key=lambda row: (str(row[:3]), row[5]))
        for results in (scored, expected)
    )
    for actual_row, expected_row in zip(*ordered, strict=True):
        assert (
            actual_row[:4] == expected_row[:4]
            and actual_row.train_tokens == expected_row[6]
        )
        assert actual_row.base_score == pytest.approx(expected_row[4])
        assert actual_row.score == pytest.approx(expected_row[5], rel=0.02, abs=1)
        assert actual_row.perplexity == pytest.approx(
            10 ** (-actual_row.score / actual_row.n_tokens)
        )
    ordered, shuffled = sorted(row.perplexity for row in scored if row.n_tokens == 201)
    assert 10 * ordered < shuffled


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (1, "a b")]])
def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark, rows):
    scored = score_documents(
        documents(spark, rows), lit(False), SamplerConfig(burn_in=0, samples=1)
    )
    assert_rows(scored, [(1, False, 3, 0, 0.0, 0.0, 0, 1.0)] * len(rows))


def test_sample_baseline_matches_reference_and_model_beats_it_on_held_out_text(
    spark, sample
):
    ids = [doc_id for [doc_id] in read_sample_rows(sample, "documents", "doc_id")]
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids],
        }
    )
    scored = queries.language_model_scores(spark, sample).toArrow()
    assert_rows(
        scored.select(range(6)),
        collect_rows(run_reference_query(sample, "unigram_baseline", folds=folds)),
    )
    held_out = scored.to_pandas().query("held_out")
    assert held_out["base_score"].sum() < held_out["score"].sum() < 0
