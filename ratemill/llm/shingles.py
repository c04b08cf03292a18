"""Hash word shingles to 64-bit tokens and summarise each document's shingle set."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    inline,
    monotonically_increasing_id,
    octet_length,
)

from ratemill.llm.frames import Workspace, document_key
from ratemill.llm.packed import (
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
from ratemill.llm.shards import (
    expand_runs,
    split_into_slices,
    map_shards,
    mix64,
    counts_to_offsets,
    reduce_runs,
    run_starts,
    sort_with_indices,
    split_words,
)
from ratemill.operators.frames import estimate_input_bytes

# MinHash bands suggest which documents to group. They affect the cost of a join, never its result.
_BANDS, _BAND_ROWS = 12, 4
_SUMMARY_DDL = "n_shingles array<long>, digest array<binary>, bands array<array<long>>"


@dataclass(frozen=True)
class ShingleSets:
    """Sparse shingle sets. `union` holds the sorted distinct hashes; text `owners[i]` contains `union[tokens[i]]`."""

    union: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray


def _hash_slice_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    counts = np.maximum(words.counts - shingle_size + 1, np.sign(words.counts))
    doc_indices, starts = expand_runs(counts)
    starts += words.offsets[doc_indices]
    word_counts = words.counts[doc_indices]
    padded = np.concatenate([words.hashes, np.zeros(shingle_size, np.uint64)])
    hashes = np.zeros(len(doc_indices), np.uint64)
    for position in range(shingle_size):
        hashes = mix64(hashes + padded[position:][starts] * (position < word_counts))
    return hashes, counts


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order and the count per text.

    A non-empty text with fewer than `shingle_size` words yields a single shingle.
    """
    hashes, counts = zip(
        *(
            _hash_slice_shingles(texts[chunk], shingle_size)
            for chunk in split_into_slices(texts)
        )
    )
    return np.concatenate(hashes), np.concatenate(counts)


def _to_shingle_sets(hashes: np.ndarray, counts: np.ndarray) -> ShingleSets:
    sorted_hashes, order = sort_with_indices(hashes)
    doc_indices = np.repeat(
        np.arange(len(counts), dtype=np.min_scalar_type(len(counts))), counts
    ).take(order)
    del order
    is_new_token, is_new_pair = np.ones((2, len(sorted_hashes)), bool)
    is_new_token[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_new_pair[1:] = is_new_token[1:] | (doc_indices[1:] != doc_indices[:-1])
    sorted_hashes = sorted_hashes[is_new_token]
    return ShingleSets(
        sorted_hashes,
        np.cumsum(is_new_token[is_new_pair], dtype=np.int32) - 1,
        doc_indices[is_new_pair].astype(np.int32),
    )


def shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct shingles of `shingle_size` words, with ASCII letters lowercased."""
    return _to_shingle_sets(*_hash_shingles(texts, shingle_size))


def min_overlap(set_sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return how many tokens each set must share with another to be at least `threshold_pct` percent similar."""
    return (threshold_pct * set_sizes + 99) // 100


def _summarise_shard(shard: pa.RecordBatch, shingle_size: int, key_bits: int) -> dict:
    """Build one row holding the shard's document summaries and an inverted index from tokens to documents."""
    hashes, counts = _hash_shingles(shard["text"], shingle_size)
    sets = _to_shingle_sets(hashes, counts)
    offsets = counts_to_offsets(counts)
    digests = np.zeros((2, len(shard)), np.uint64)
    for digest, terms in zip(digests, (sets.union, mix64(sets.union))):
        np.add.at(digest, sets.owners, terms[sets.tokens])
    bands = np.zeros((_BANDS, len(shard)), np.uint64)
    hashes32 = hashes.astype(np.uint32)
    del hashes, terms
    for i, multiplier in enumerate(
        mix64(np.arange(1, _BANDS * _BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    ):
        bands[i % _BANDS] = mix64(
            bands[i % _BANDS]
            + reduce_runs(np.minimum, hashes32 * multiplier, offsets, np.uint32)
        )
    return {
        "key": pa.ListArray.from_arrays([0, len(shard)], shard["key"]),
        "n_shingles": [np.bincount(sets.owners, minlength=len(shard))],
        "digest": [[digest.tobytes() for digest in digests.T]],
        "bands": [bands.view(np.int64).T.tolist()],
        "n_keys": [len(sets.union)],
        "keys": [pack_keys(sets.union >> (64 - key_bits))],
        "values": [pack(np.bincount(sets.tokens)[None])],
        "owners": [pack(sets.owners)],
    }


def summarise_sets(
    docs: DataFrame,
    workspace: Workspace,
    shingle_size: int,
    threshold_pct: int,
    shard_bytes: int,
    keys_per_bucket: int,
) -> DataFrame:
    """Materialize one summary row per document: (key, n_shingles, digest, bands, reach).

    Identical sets have the same 128-bit `digest`. `reach` is the largest k such that `threshold_pct` percent of the
    document's shingles have a document frequency of at least k. If it does not exceed the number of copies of the
    document, too few of its shingles occur elsewhere for any other set to be similar. Frequencies are counted on
    truncated hashes, so collisions can only overestimate `reach`.
    """
    key_bits = min(64, max(32, estimate_input_bytes(docs).bit_length() + 7))
    texts = docs.select(
        document_key().alias("key"), "text", octet_length("text").alias("weight")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    ddl = f"key array<{key_type}>, {_SUMMARY_DDL}, n_keys long, keys binary, values binary, owners binary"

    def drop_singletons(_: int, keys: np.ndarray, doc_freqs: np.ndarray) -> dict:
        return {
            "keys": keys[doc_freqs[0] > 1],
            "values": doc_freqs[:, doc_freqs[0] > 1],
        }

    def compute_reach(shard: dict) -> Iterator[dict]:
        set_sizes = shard["n_shingles"].to_numpy()
        doc_freqs = np.repeat(
            unpack_lookup_results(shard["answers"])[0], unpack(shard["values"])[0]
        )
        radix = doc_freqs.max() + 1
        sorted_pairs = np.append(
            np.sort(unpack(shard["owners"]) * radix + doc_freqs), 0
        )
        cutoff_freqs = (
            sorted_pairs[np.cumsum(set_sizes) - min_overlap(set_sizes, threshold_pct)]
            % radix
        )
        yield {
            "block": shard["block"],
            "reach": np.maximum(cutoff_freqs, 1) * np.sign(set_sizes),
        }

    with Workspace(docs.sparkSession) as temp_workspace:
        shards = map_shards(
            texts,
            lambda shard: _summarise_shard(shard, shingle_size, key_bits),
            ddl,
            shard_bytes,
        )
        shards = temp_workspace.keep(
            shards.withColumn("block", monotonically_increasing_id())
        )
        key_width = bucket_width(
            key_bits, shards.agg(F.sum("n_keys")).first()[0] or 0, keys_per_bucket
        )
        shard_counts = split_into_buckets(
            shards["block", "keys", "values"],
            lambda shard: stored_entries([shard]),
            key_width,
        )
        lookup_keys = split_into_buckets(
            shards["block", "keys"],
            lambda shard: keys_only(unpack_keys(shard["keys"])),
            key_width,
        )
        lookup_results = look_up(
            lookup_keys,
            temp_workspace.keep(sum_by_key(shard_counts, drop_singletons)),
            1,
        )
        with_freqs = shards["block", "n_shingles", "values", "owners"].join(
            lookup_results.hint("merge"), "block"
        )
        reach_df = map_blocks(
            with_freqs, compute_reach, "block long, reach array<long>"
        )
        zipped = arrays_zip(
            "key",
            "n_shingles",
            "digest",
            "bands",
            coalesce("reach", array()).alias("reach"),
        )
        return workspace.keep(
            shards.join(reach_df.hint("merge"), "block", "left").select(inline(zipped))
        )
