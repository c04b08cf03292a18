"""Perplexity under a hierarchical Pitman-Yor bigram model, fitted by Gibbs sampling on the whole corpus.

The model uses the Chinese restaurant process representation: each context word has a restaurant whose customers are
the tokens that follow it. Each table adds one customer to the shared root restaurant, whose base distribution is
uniform over the training vocabulary plus one unknown word. Words and word pairs (bigrams) are never pruned, collected
or broadcast. Pairs are hash-partitioned into buckets, so even the most frequent context is spread across all tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from ratemill.llm.frames import Workspace, materialize
from ratemill.llm.packed import (
    BUCKET_KEYS,
    KeyValueArrays,
    sum_by_key,
    unpack_lookup_results,
    keys_only,
    look_up,
    map_blocks,
    pack,
    pack_keys,
    bucket_width,
    split_into_buckets,
    stored_entries,
    unpack,
    unpack_keys,
)
from ratemill.llm.seating import PitmanYorParams
from ratemill.llm.shards import (
    GOLDEN_GAMMA,
    SHARD_BYTES,
    distinct,
    factorize,
    map_shards,
    counts_to_offsets,
    run_starts,
    split_words,
)
from ratemill.operators.frames import union_all

# Additive smoothing constant for the unigram baseline.
PSEUDO_COUNT = 0.1
_END_HASH = 0
_SCORES_SCHEMA = "n_known array<long>, base_score array<double>, score array<double>"
_DOCUMENTS_SCHEMA = "doc_id array<long>, trained array<boolean>, n_tokens array<long>"


@dataclass(frozen=True)
class SamplerConfig:
    """Model priors, and the number of Gibbs sweeps to discard (`burn_in`) and to average (`samples`)."""

    contexts: PitmanYorParams = PitmanYorParams(discount=0.9, strength=10.0)
    root: PitmanYorParams = PitmanYorParams(discount=0.6, strength=1.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "The sampler needs at least one sample, and a burn-in that is not negative."
            )

    def random(self, purpose: str, sweep: int, bucket: int = 0) -> np.random.Generator:
        """Return a deterministically seeded generator, so a retried task draws the same values."""
        return np.random.default_rng([self.seed, sweep, bucket, *purpose.encode()])


@dataclass(frozen=True)
class _BucketLayout:
    """Key encoding and bucket widths used to partition word ids and pair keys."""

    id_bits: int
    word_width: int
    pair_width: int

    def pair_keys(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Encode each id pair as one uniformly distributed key. The multiplier is odd, so this is invertible."""
        return (contexts << self.id_bits | targets) * GOLDEN_GAMMA & (
            4**self.id_bits - 1
        )

    def pair_words(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode pair keys into distinct word ids and each pair's context and target indices into those ids."""
        decoded = keys * pow(GOLDEN_GAMMA, -1, 1 << 64) & (4**self.id_bits - 1)
        ids, indices = factorize(
            np.concatenate([decoded >> self.id_bits, decoded & (2**self.id_bits - 1)])
        )
        return ids, indices.reshape(2, -1)

    def token_pairs(self, shard: dict) -> np.ndarray:
        """Return each token's pair key. The context of a document's first token is the preceding end token."""
        ids = unpack_keys(shard["words"])[unpack(shard["tokens"])]
        return self.pair_keys(np.roll(ids, 1), ids)


@dataclass(frozen=True)
class _Seating:
    """Per-word sampler state after a Gibbs sweep.

    `words` has four values per training word: its count (also the number of customers in its restaurant), the table
    count of that restaurant, and its customer and table counts in the root.
    """

    words: DataFrame
    n_words: int
    n_tokens: int
    root_customers: int
    root_tables: int


def _tokenize_shard(shard: pa.RecordBatch) -> dict:
    """Tokenize a shard into one row holding its distinct word hashes and its tokens as indices into them."""
    words = split_words(shard["text"])
    hashes, tokens = factorize(np.insert(words.hashes, words.offsets[1:], _END_HASH))
    documents = {name: [shard[name].to_pylist()] for name in ("doc_id", "trained")} | {
        "n_tokens": [words.counts + 1]
    }
    return documents | {
        "size": [len(tokens)],
        "words": [pack_keys(hashes)],
        "tokens": [pack(tokens)],
    }


def _assign_word_ids(
    texts: DataFrame, workspace: Workspace, shard_bytes: int, bucket_keys: int
) -> tuple[DataFrame, _BucketLayout]:
    """Materialize the corpus as shards whose `words` are dense ids, so a word pair fits in one 64-bit key."""
    with Workspace(texts.sparkSession) as hash_workspace:
        shards = map_shards(
            texts,
            _tokenize_shard,
            f"{_DOCUMENTS_SCHEMA}, size long, words binary, tokens binary",
            shard_bytes,
        )
        shards = hash_workspace.keep(
            shards.withColumn("block", monotonically_increasing_id())
        )
        n_tokens = shards.agg(F.sum("size")).first()[0] or 0
        hash_width = bucket_width(64, n_tokens, 2 * bucket_keys)
        hashes = split_into_buckets(
            shards["block", "words"],
            lambda shard: keys_only(unpack_keys(shard["words"])),
            hash_width,
        )
        vocabulary = hash_workspace.keep(sum_by_key(hashes))
        stride, last_bucket = (
            value or 1
            for value in vocabulary.agg(F.max("n_keys"), F.max("bucket")).first()
        )
        id_bits = (stride * (last_bucket + 1)).bit_length()
        if id_bits > 32:
            raise ValueError(
                "The corpus has more distinct words than 32-bit ids can tell apart."
            )

        def assign_bucket_ids(rows: list[dict]) -> KeyValueArrays:
            keys, _ = stored_entries(rows)
            return keys, rows[0]["bucket"] * stride + np.arange(len(keys))[None]

        def pack_word_ids(result: dict) -> Iterator[dict]:
            yield {
                "block": result["block"],
                "words": pack_keys(unpack_lookup_results(result["answers"])[0]),
            }

        ids = map_blocks(
            look_up(hashes, vocabulary, 1, assign_bucket_ids),
            pack_word_ids,
            "block long, words binary",
        )
        layout = _BucketLayout(
            id_bits, stride, bucket_width(2 * id_bits, n_tokens, bucket_keys)
        )
        return (
            workspace.keep(
                shards.drop("words", "size").join(ids.hint("merge"), "block")
            ),
            layout,
        )


def _count_pairs(shards: DataFrame, layout: _BucketLayout) -> DataFrame:
    """Count each training pair. Only repeated pairs can be resampled, so they are also stored separately."""

    def count_training_pairs(shard: dict) -> KeyValueArrays:
        train_mask = np.repeat(
            shard["trained"].to_numpy(zero_copy_only=False), shard["n_tokens"]
        )
        keys = np.sort(layout.token_pairs(shard)[train_mask])
        starts = run_starts(keys)
        return keys[starts], np.diff(starts, append=len(keys))[None]

    def pack_repeated_pairs(_: int, keys: np.ndarray, sums: np.ndarray) -> dict:
        is_repeated = sums[0] > 1
        ids, indices = layout.pair_words(keys[is_repeated])
        return {
            "words": pack_keys(ids),
            "places": pack(indices),
            "customers": pack(sums[0, is_repeated]),
        }

    parts = split_into_buckets(
        shards.drop("doc_id"), count_training_pairs, layout.pair_width
    )
    pair_counts = sum_by_key(
        parts, pack_repeated_pairs, "words binary, places binary, customers binary"
    )
    return pair_counts.withColumn("block", col("bucket"))


def _word_sums(
    n_words: int, indices: np.ndarray, counts: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Aggregate pair statistics into each word's token count, context table count and root customer count."""
    contexts, targets = indices
    terms = ((targets, counts), (contexts, tables), (targets, tables))
    return np.array(
        [np.bincount(words, weights, n_words) for words, weights in terms], np.int64
    )


def _init_table_counts(pairs: DataFrame, layout: _BucketLayout) -> DataFrame:
    """Compute the per-word sums for the sampler's initial state, which has the minimum of one table per pair."""

    def compute_initial_sums(bucket: dict) -> KeyValueArrays:
        keys, (counts,) = stored_entries([bucket])
        ids, indices = layout.pair_words(keys)
        return ids, _word_sums(len(ids), indices, counts, np.ones(len(keys)))

    return split_into_buckets(
        pairs["block", "keys", "values"], compute_initial_sums, layout.word_width
    )


def _reseat_root(
    parts: DataFrame,
    prev_state: _Seating | None,
    sweep: int,
    sampler: SamplerConfig,
    workspace: Workspace,
) -> _Seating:
    """Sum the context table counts per word and resample the root's table counts from them."""
    n_words, root_tables = (
        (prev_state.n_words, prev_state.root_tables) if prev_state else (0, 0)
    )
    new_table_weight = (
        sampler.root.draw_opening_weight(root_tables, sampler.random("opening", sweep))
        if prev_state
        else 0.0
    )

    def sample_root_tables(bucket: int, _: np.ndarray, sums: np.ndarray) -> dict:
        tables = sampler.root.draw_tables(
            sums[2],
            new_table_weight / (n_words + 1),
            sampler.random("root", sweep, bucket),
        )
        return {"values": np.vstack([sums[:3], tables])}

    words = workspace.keep(sum_by_key(parts, sample_root_tables))
    totals = words.agg(
        F.sum("n_keys"), *(F.sum(col("totals")[row]) for row in (0, 2, 3))
    ).first()
    return _Seating(
        words["bucket", "keys", "values"], *(total or 0 for total in totals)
    )


def _root_weights(state: _Seating, root: PitmanYorParams) -> tuple[float, float]:
    """Return the root's backoff weight per word, known or unknown, and its total weight."""
    return (
        root.opening_weight(state.root_tables) / (state.n_words + 1),
        root.strength + state.root_customers,
    )


def _resample_context_tables(
    pairs: DataFrame,
    prev_state: _Seating,
    sweep: int,
    sampler: SamplerConfig,
    layout: _BucketLayout,
) -> DataFrame:
    """Sample the table count of each repeated pair, and sum the extra tables (beyond each pair's first) by word."""
    backoff_weight, root_weight = _root_weights(prev_state, sampler.root)

    def sample_weights(rows: list[dict]) -> KeyValueArrays:
        ids, (_, tables, root_customers, root_tables) = stored_entries(rows)
        rng = sampler.random("weights", sweep, rows[0]["bucket"])
        root_probs = (
            rng.gamma(root_customers - sampler.root.discount * root_tables)
            + backoff_weight
        ) / root_weight
        return ids, np.array(
            [sampler.contexts.draw_opening_weight(tables, rng), root_probs], np.float32
        )

    def sample_tables(bucket: dict) -> Iterator[dict]:
        ids = unpack_keys(bucket["words"])
        indices = unpack(bucket["places"])
        new_table_weights, root_probs = unpack_lookup_results(bucket["answers"])
        pair_weights = new_table_weights[indices[0]] * root_probs[indices[1]]
        rng = sampler.random("contexts", sweep, bucket["block"])
        extra_tables = (
            sampler.contexts.draw_tables(unpack(bucket["customers"]), pair_weights, rng)
            - 1
        )
        sums = np.pad(
            _word_sums(len(ids), indices, np.zeros(len(extra_tables)), extra_tables),
            [(0, 1), (0, 0)],
        )
        changed = sums.any(axis=0)
        word_deltas = {
            "keys": pack_keys(ids[changed]),
            "values": pack(sums[:, changed]),
        }
        yield {
            "block": bucket["block"],
            "further_tables": pack(extra_tables),
            **word_deltas,
        }

    lookup_keys = split_into_buckets(
        pairs["block", "words"],
        lambda bucket: keys_only(unpack_keys(bucket["words"])),
        layout.word_width,
    )
    word_weights = look_up(lookup_keys, prev_state.words, 2, sample_weights)
    repeated_pairs = pairs["block", "words", "places", "customers"].join(
        word_weights.hint("merge"), "block"
    )
    return map_blocks(
        repeated_pairs,
        sample_tables,
        "block long, further_tables binary, keys binary, values binary",
    )


def _run_gibbs_sampler(
    pairs: DataFrame,
    sampler: SamplerConfig,
    layout: _BucketLayout,
    workspace: Workspace,
) -> tuple[DataFrame, list[_Seating]]:
    """Run all sweeps. Return the pairs with their extra table counts, and the word states, per post-burn-in sweep."""
    initial_state = state = _reseat_root(
        _init_table_counts(pairs, layout), None, 0, sampler, workspace
    )
    table_samples, states = [], []
    for sweep in range(1, sampler.burn_in + sampler.samples + 1):
        tables = workspace.keep(
            _resample_context_tables(pairs, state, sweep, sampler, layout)
        )
        word_deltas = split_into_buckets(
            tables["block", "keys", "values"],
            lambda row: stored_entries([row]),
            layout.word_width,
        )
        state = _reseat_root(
            word_deltas.drop("block").unionByName(initial_state.words),
            state,
            sweep,
            sampler,
            workspace,
        )
        table_samples.append(tables["block", "further_tables"])
        states.append(state)
    post_burn_in = (
        union_all(table_samples[sampler.burn_in :])
        .groupBy("block")
        .agg(collect_list("further_tables").alias("drawn"))
    )
    pair_samples = pairs["block", "bucket", "keys", "values"].join(
        post_burn_in.hint("merge"), "block", "left"
    )
    return pair_samples, states[sampler.burn_in :]


def _lookup_pair_counts(
    shards: DataFrame, pair_samples: DataFrame, layout: _BucketLayout
) -> DataFrame:
    """For each shard's distinct pairs, look up the customer count and the extra tables summed over all samples."""

    def read_pair_counts(rows: list[dict]) -> KeyValueArrays:
        keys, (customers,) = stored_entries(rows)
        extra_tables = np.zeros_like(customers)
        for tables in rows[0]["drawn"] or ():
            extra_tables[customers > 1] += unpack(tables.as_py())
        return keys, np.array([customers, extra_tables])

    tokens = shards["block", "words", "tokens"]
    lookup_keys = split_into_buckets(
        tokens,
        lambda shard: keys_only(distinct(layout.token_pairs(shard))),
        layout.pair_width,
    )
    return look_up(lookup_keys, pair_samples, 2, read_pair_counts).withColumnRenamed(
        "answers", "pair_answers"
    )


def _lookup_word_counts(
    shards: DataFrame, states: list[_Seating], layout: _BucketLayout
) -> DataFrame:
    """For each shard's distinct words, look up the word count followed by the three sampled values of each sweep."""

    def stack_samples(rows: list[dict]) -> KeyValueArrays:
        samples = [
            unpack(row["values"]) for row in sorted(rows, key=lambda row: row["sample"])
        ]
        return unpack_keys(rows[0]["keys"]), np.vstack(
            [samples[0][:1], *(sample[1:] for sample in samples)]
        )

    word_samples = union_all(
        state.words.withColumn("sample", lit(index))
        for index, state in enumerate(states)
    )
    lookup_keys = split_into_buckets(
        shards["block", "words"],
        lambda shard: keys_only(unpack_keys(shard["words"])),
        layout.word_width,
    )
    return look_up(
        lookup_keys, word_samples, 1 + 3 * len(states), stack_samples
    ).withColumnRenamed("answers", "word_answers")


def _score_shards(
    shards: DataFrame,
    states: list[_Seating],
    sampler: SamplerConfig,
    layout: _BucketLayout,
) -> DataFrame:
    """Average each token's predictive probability over the samples, and sum the log probabilities per document."""
    root_terms = [_root_weights(state, sampler.root) for state in states]
    base_total = states[0].n_tokens + PSEUDO_COUNT * (states[0].n_words + 1)
    prior, n_samples = sampler.contexts, len(states)

    def score_shard(shard: dict) -> Iterator[dict]:
        targets = unpack(shard["tokens"])
        contexts = np.roll(targets, 1)
        counts, *sampled_counts = unpack_lookup_results(shard["word_answers"])
        customers, extra_tables = unpack_lookup_results(shard["pair_answers"])
        discounted_counts = customers - prior.discount * (
            np.minimum(customers, 1) + extra_tables / n_samples
        )
        weights = discounted_counts[factorize(layout.token_pairs(shard))[1]]
        for index, (backoff_weight, root_weight) in enumerate(root_terms):
            tables, root_customers, root_tables = sampled_counts[
                3 * index : 3 * index + 3
            ]
            root_probs = (
                root_customers - sampler.root.discount * root_tables + backoff_weight
            ) / root_weight
            weights += (
                prior.opening_weight(tables)[contexts] * root_probs[targets] / n_samples
            )
        per_token = {
            "n_known": np.sign(counts)[targets],
            "base_score": np.log10((counts + PSEUDO_COUNT) / base_total)[targets],
            "score": np.log10(weights / (prior.strength + counts)[contexts]),
        }
        starts = counts_to_offsets(shard["n_tokens"].to_numpy())[:-1]
        documents = {
            name: shard[name].to_pylist() for name in ("doc_id", "trained", "n_tokens")
        }
        yield documents | {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }

    scored = map_blocks(shards, score_shard, f"{_DOCUMENTS_SCHEMA}, {_SCORES_SCHEMA}")
    return scored.select(inline(arrays_zip(*scored.columns)))


def score_documents(
    docs: DataFrame,
    train: Column,
    sampler: SamplerConfig = SamplerConfig(),
    shard_bytes: int = SHARD_BYTES,
    bucket_keys: int = BUCKET_KEYS,
) -> DataFrame:
    """Fit the model on the documents where `train` is true, then score all documents.

    A document's tokens are its words, with ASCII letters lowercased, plus an end token. Returns one row per input row:

    - `doc_id`, and `trained`, which is false where `train` is null;
    - `n_tokens`, `n_known` (in-vocabulary tokens) and `train_tokens` (the size of the training set);
    - `score`, the log10 probability of the text, and the per-token `perplexity`;
    - `base_score`, the score under a unigram baseline smoothed by `PSEUDO_COUNT`, to measure the gain from context.

    Null or empty text is just the end token, and long text is not truncated. Duplicate rows are each counted, and
    identical texts get identical scores. Ids may be null or duplicated, and other columns are ignored. With no
    training rows, every token is the unknown word, with probability 1. Empty input gives an empty result. Scores
    depend on the seed and on `bucket_keys`, but not on the input partitioning.
    """
    trained = coalesce(train, lit(False)).alias("trained")
    texts = docs.select(
        col("doc_id").cast("long"),
        trained,
        "text",
        octet_length("text").alias("weight"),
    )
    with Workspace(docs.sparkSession) as workspace:
        shards, layout = _assign_word_ids(texts, workspace, shard_bytes, bucket_keys)
        with Workspace(docs.sparkSession) as pair_workspace:
            pair_samples, states = _run_gibbs_sampler(
                pair_workspace.keep(_count_pairs(shards, layout)),
                sampler,
                layout,
                workspace,
            )
            pair_counts = workspace.keep(
                _lookup_pair_counts(shards, pair_samples, layout)
            )
        word_counts = _lookup_word_counts(shards, states, layout)
        shards_with_counts = shards.join(pair_counts.hint("merge"), "block").join(
            word_counts.hint("merge"), "block"
        )
        scores = materialize(_score_shards(shards_with_counts, states, sampler, layout))
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": lit(states[0].n_tokens).cast("long"), "perplexity": perplexity}
    )
