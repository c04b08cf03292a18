"""A quality classifier: a factorisation machine (Rendle, 2010) over hashed words, text structure and metadata.

Each feature has a weight and a latent vector, and each pairwise interaction is the dot product of two latent vectors.
The interactions sum to half of (the square of the sum minus the sum of the squares), so scoring is linear in the
document length.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from ratemill.llm.frames import document_key, materialize, unwrap, wrap
from ratemill.llm.shards import (
    SHARD_BYTES,
    byte_mask,
    distinct,
    expand_runs,
    split_into_slices,
    map_shards,
    counts_to_offsets,
    reduce_runs,
    split_words,
    text_bytes,
)

WORD_SLOTS = 1 << 16
METADATA_SLOTS = 1 << 10
STATISTICS = 11
N_FEATURES = STATISTICS + METADATA_SLOTS + WORD_SLOTS
# Character classes counted per word: markup symbols, uppercase, digits, exclamations, prose punctuation, line breaks.
_CHARACTER_CLASSES = (
    b"#*$%&|<>{}[]~^=_\\",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"!?",
    b".,;:",
    b"\n",
)
# Prior pseudo-counts: without labels, the model assumes four in five documents are good.
_PRIOR_GOOD, _PRIOR_BAD = 4, 1
_EXAMPLES_DDL = "draw long, label double, indices array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training with mini-batch AdaGrad on the logistic loss.

    Training runs in a single task on a pseudo-random sample of at most `max_documents` labelled documents and
    `max_bytes` of text (plus one document). `metadata` lists columns or SQL expressions to use as extra features.
    """

    metadata: Sequence[str] = ()
    max_documents: int = 16_000
    max_bytes: int = 64 << 20
    rank: int = 8
    steps: int = 400
    batch: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in CSR format: row `i` is `offsets[i]:offsets[i + 1]` of `indices` and `values`."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        counts = np.diff(self.offsets)[rows]
        row_ids, positions = expand_runs(counts)
        positions += self.offsets[rows][row_ids]
        return Features(
            counts_to_offsets(counts), self.indices[positions], self.values[positions]
        )

    def times(self, vector: np.ndarray, power: int = 1) -> np.ndarray:
        """Return each row's dot product with a dense vector, after raising the row's values to `power`."""
        return reduce_runs(
            np.add, vector[self.indices] * self.values**power, self.offsets, np.float64
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. Its size depends only on `N_FEATURES` and the rank, not on the corpus."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: Sequence[str] = ()

    def logits(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and the weighted sums of its latent factors."""
        sums = np.array([features.times(factor) for factor in self.factors])
        sum_of_squares = features.times((self.factors**2).sum(axis=0), power=2)
        return (
            self.bias
            + features.times(self.weights)
            + ((sums**2).sum(axis=0) - sum_of_squares) / 2,
            sums,
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def extract_text_features(texts: pa.Array, metadata: pa.Array) -> Features:
    """Extract text structure statistics, one-hot metadata hashes, and distinct hashed words scaled to a fixed L2 norm."""
    words, (data, byte_offsets), n_docs = (
        split_words(texts),
        text_bytes(texts),
        len(texts),
    )
    row_ids, positions = expand_runs(words.counts)
    slot_row_ids, slots = np.divmod(
        distinct(row_ids * WORD_SLOTS + words.hashes.view(np.int64) % WORD_SLOTS),
        WORD_SLOTS,
    )
    n_slots = np.bincount(slot_row_ids, minlength=n_docs)

    repeats_previous = (words.hashes == np.roll(words.hashes, 1)) & (positions > 0)
    totals = [
        np.diff(np.searchsorted(np.flatnonzero(byte_mask(data, chars)), byte_offsets))
        for chars in _CHARACTER_CLASSES
    ]
    totals += [
        np.bincount(row_ids, weights, n_docs)
        for weights in (repeats_previous, words.lengths <= 3, words.lengths / 20)
    ]
    ratios = np.minimum(
        np.array([*totals, words.counts - n_slots]) / np.maximum(words.counts, 1), 1
    )
    statistics = 4 * np.vstack([ratios, 1 / np.sqrt(1 + words.counts)])

    metadata_slots = metadata.flatten().to_numpy().reshape(n_docs, -1) % METADATA_SLOTS
    fixed_indices = np.hstack(
        [np.tile(np.arange(STATISTICS), (n_docs, 1)), STATISTICS + metadata_slots]
    )
    fixed_values = np.hstack([statistics.T, np.ones(metadata_slots.shape)])
    insert_positions = np.repeat(
        counts_to_offsets(n_slots)[:-1], fixed_indices.shape[1]
    )
    indices = np.insert(
        STATISTICS + METADATA_SLOTS + slots, insert_positions, fixed_indices.ravel()
    )
    values = np.insert(
        0.25 / np.sqrt(n_slots[slot_row_ids]), insert_positions, fixed_values.ravel()
    )
    return Features(
        counts_to_offsets(n_slots + fixed_indices.shape[1]), indices, values
    )


def _iter_feature_slices(texts: pa.Array, metadata: pa.Array) -> Iterator[Features]:
    return (
        extract_text_features(texts[row_slice], metadata[row_slice])
        for row_slice in split_into_slices(texts)
    )


def fit(
    features: Features, labels: np.ndarray, config: TrainingConfig
) -> FactorisationMachine:
    """Fit a model in memory. Each step reads and updates parameters only for the features present in its batch."""
    rng = np.random.default_rng(config.seed)
    bias = np.log(
        (labels.sum() + _PRIOR_GOOD) / (len(labels) - labels.sum() + _PRIOR_BAD)
    )
    seen = np.bincount(features.indices, minlength=N_FEATURES) > 0
    params = np.vstack(
        [np.zeros(N_FEATURES), rng.normal(0, 0.05, (config.rank, N_FEATURES)) * seen]
    )
    grad_sq_sum = np.full(params.shape, 1e-3)
    for _ in range(config.steps if len(labels) else 0):
        batch_rows = rng.integers(len(labels), size=config.batch)
        batch = features.take(batch_rows)
        active_indices, local_indices = np.unique(batch.indices, return_inverse=True)
        active_params = params[:, active_indices]
        logits, factor_sums = FactorisationMachine(
            bias, active_params[0], active_params[1:]
        ).logits(Features(batch.offsets, local_indices, batch.values))
        errors = (_sigmoid(logits) - labels[batch_rows]) / config.batch
        row_ids, _ = expand_runs(np.diff(batch.offsets))
        weighted_errors = errors[row_ids] * batch.values
        gradient = np.array(
            [
                np.bincount(local_indices, weighted_errors * scale)
                for scale in (1, *factor_sums[:, row_ids])
            ]
        )
        gradient[1:] -= active_params[1:] * np.bincount(
            local_indices, weighted_errors * batch.values
        )
        gradient += config.penalty * active_params
        grad_sq_sum[:, active_indices] = active_sq_sum = (
            grad_sq_sum[:, active_indices] + gradient**2
        )
        params[:, active_indices] = (
            active_params - config.learning_rate * gradient / np.sqrt(active_sq_sum)
        )
        bias -= config.learning_rate * errors.sum()
    return FactorisationMachine(float(bias), params[0], params[1:], config.metadata)


def _input_columns(metadata: Sequence[str]) -> dict[str, Column]:
    hashes = [
        xxhash64(lit(index), F.expr(expr).cast("string"))
        for index, expr in enumerate(metadata)
    ]
    return {
        "metadata": array(*hashes).cast("array<long>"),
        "weight": octet_length("text"),
    }


def _sample_training_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return (key, draw, label) for a training sample of at most `max_documents` documents."""
    binary_label = (col("label").cast("int") > 0).cast("double")
    mean_labels_df = (
        labels.filter(binary_label.isNotNull())
        .groupBy("doc_id")
        .agg(avg(binary_label).alias("label"))
    )
    sizes_df = docs.select(
        "doc_id",
        document_key().alias("key"),
        zeroifnull(octet_length("text")).alias("size"),
    )
    candidates_df = (
        sizes_df.distinct()
        .join(mean_labels_df, "doc_id")
        .withColumn("draw", xxhash64("key", lit(config.seed)))
    )
    preceding_bytes = F.sum("size").over(Window.orderBy("draw")) - col("size")
    sample_df = (
        candidates_df.orderBy("draw")
        .limit(config.max_documents)
        .withColumn("before", preceding_bytes)
    )
    return materialize(
        sample_df.filter(col("before") < config.max_bytes).select(
            "key", "draw", "label"
        )
    )


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorisationMachine:
    """Train a model on the documents that have a (doc_id, label) row, where 1 is good and 0 is bad.

    Null labels, null ids and labels with no matching document are ignored. Multiple labels for one id are averaged,
    and documents are deduplicated. With no training examples, the model scores every document 0.8.
    """

    def featurise(shard: pa.RecordBatch) -> dict:
        indices, values = [], []
        for features in _iter_feature_slices(shard["text"], shard["metadata"]):
            indices.append(
                pa.ListArray.from_arrays(
                    features.offsets, features.indices.astype(np.int32)
                )
            )
            values.append(
                pa.ListArray.from_arrays(
                    features.offsets, features.values.astype(np.float32)
                )
            )
        feature_columns = {
            "indices": pa.concat_arrays(indices),
            "values": pa.concat_arrays(values),
        }
        return {"draw": shard["draw"], "label": shard["label"], **feature_columns}

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            _, label, indices, values = pa.concat_batches(batches).columns
            features = Features(
                indices.offsets.to_numpy(),
                indices.values.to_numpy(),
                values.values.to_numpy(),
            )
            model = fit(features, label.to_numpy(), config)
            yield pa.record_batch(
                {
                    "value": np.concatenate(
                        [[model.bias], model.weights, model.factors.ravel()]
                    )
                }
            )

    texts_df = wrap(
        docs, key=document_key(), text=col("text"), **_input_columns(config.metadata)
    ).drop("row")
    sample_df = texts_df.join(
        broadcast(_sample_training_labels(docs, labels, config)), "key"
    )
    deduped_df = sample_df.groupBy("draw").agg(
        F.min(struct("metadata", "label", "weight", "text")).alias("first")
    )
    examples_df = map_shards(
        deduped_df.select("draw", "first.*"), featurise, _EXAMPLES_DDL, SHARD_BYTES
    )
    params = (
        examples_df.repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(fit_partition, "value double")
        .toArrow()
    )
    if not len(params):
        return fit(
            Features(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0)),
            np.zeros(0),
            config,
        )
    bias, weights, factors = np.split(params["value"].to_numpy(), [1, 1 + N_FEATURES])
    return FactorisationMachine(
        bias.item(), weights, factors.reshape(-1, N_FEATURES), config.metadata
    )


def classify(
    docs: DataFrame, model: FactorisationMachine, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add a `score` column with the probability that each document is good, without a shuffle.

    Scores depend only on the full text and the model's metadata, so identical rows score the same. Null text is
    scored as empty text, and a null metadata value is a separate category. Empty input produces empty output.
    """
    return unwrap(_score_shards(docs, model, shard_bytes), {"score": col("score")})


def filter_by_quality(
    docs: DataFrame, model: FactorisationMachine, threshold: float
) -> DataFrame:
    """Return the documents whose `classify` score is at least `threshold`, with their columns unchanged."""
    return (
        _score_shards(docs, model, SHARD_BYTES)
        .filter(col("score") >= threshold)
        .select("row.*")
    )


def _score_shards(
    docs: DataFrame, model: FactorisationMachine, shard_bytes: int
) -> DataFrame:
    def score_shard(shard: pa.RecordBatch) -> dict:
        feature_slices = _iter_feature_slices(
            shard["row"].field("text"), shard["metadata"]
        )
        return {
            "score": _sigmoid(
                np.concatenate(
                    [model.logits(features)[0] for features in feature_slices]
                )
            )
        }

    return map_shards(
        wrap(docs, **_input_columns(model.metadata)),
        score_shard,
        "score double",
        shard_bytes,
        carry="row",
    )
