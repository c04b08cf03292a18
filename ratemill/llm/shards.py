"""Group rows into size-bounded shards that a task processes one at a time, and tokenize them into NumPy arrays."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's working memory is about ten times the size of a shard's text.
SHARD_BYTES = 8 << 20
# Added to each row's `weight` so that a shard of empty texts is still bounded.
_ROW_OVERHEAD_BYTES = 64
# Per-text operations process this many bytes at a time to keep their temporary arrays small.
_SLICE_BYTES = 256 << 10

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole rows into shards whose total `weight` exceeds `shard_bytes` by less than one row."""
    pending, remaining_bytes = [], shard_bytes
    for batch in batches:
        byte_offsets = counts_to_offsets(
            batch["weight"].fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes = remaining_bytes - (
                byte_offsets[end] - byte_offsets[start]
            )
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], shard_bytes
    if pending:
        yield pa.concat_batches(pending)


def split_into_slices(texts: pa.Array) -> list[slice]:
    """Split a shard into one or more slices of whole texts. Each exceeds `_SLICE_BYTES` by at most its first text."""
    ends = np.cumsum(
        pc.binary_length(texts.cast(pa.large_binary())).fill_null(0).to_numpy()
    )
    return [
        slice(*bounds)
        for bounds in pairwise([0, *run_starts(ends // _SLICE_BYTES)[1:], len(texts)])
    ]


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and glibc would otherwise retain it in reused workers."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_shards(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    ddl: str,
    shard_bytes: int,
    carry: str | None = None,
) -> DataFrame:
    """Shard `df` by `weight` and apply `func`. Return the pass-through column `carry`, then the `ddl` columns."""
    passthrough_cols = [carry] if carry else []
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *StructType.fromDDL(ddl)]
    )
    result_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, shard_bytes):
            result = pa.RecordBatch.from_pydict(func(shard), result_schema)
            yield pa.record_batch(
                [*shard.select(passthrough_cols).columns, *result.columns],
                names=schema.names,
            )
            release_memory()

    return df.mapInArrow(process_partition, schema)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(
            [[len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1]]
        )
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For millions of integers, sorting is faster than `np.unique`'s hash table."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative 64-bit keys and return them with their original indices.

    The indices are packed into the keys' low bits so that a plain sort can be used, which, unlike `argsort`, reads
    memory sequentially.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = keys.view(np.uint64) >> dropped_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    if not dropped_bits:
        packed >>= index_bits
        return packed.view(keys.dtype), order
    sorted_keys = keys.take(order, out=packed.view(keys.dtype), mode="clip")
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        full_key_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[full_key_order], order[full_key_order]
    return sorted_keys, order


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    sorted_keys, order = sort_with_indices(keys)
    starts = run_starts(sorted_keys)
    # Reuse the buffer of the sorted keys for the codes.
    uniques = sorted_keys[starts]
    codes = sorted_keys.view(np.int64)
    codes[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(keys))
    )
    return uniques, codes


def reduce_runs(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type
) -> np.ndarray:
    """Reduce each run of values between consecutive offsets. Empty runs reduce to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=dtype)
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `byte_values`."""
    return np.frombuffer(
        data.translate(bytes(code in byte_values for code in range(256))), bool
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened word arrays for a batch of texts. The words of text `i` are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span to 64 bits by summing the hashes of its 8-byte chunks, each salted with the remaining length."""
    chunk_counts = (lengths + 7) >> 3
    span_ids, chunk_offsets = expand_runs(chunk_counts)
    chunk_offsets <<= 3
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        starts[span_ids] + chunk_offsets
    ]
    remaining_bytes = (lengths[span_ids] - chunk_offsets).view(np.uint64)
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    chunks += remaining_bytes * GOLDEN_GAMMA
    return np.add.reduceat(mix64(chunks), counts_to_offsets(chunk_counts)[:-1])


def _split_slice(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, ...]:
    """Tokenize one slice and return the word hashes, word counts per text, word starts and word lengths."""
    data, text_offsets = text_bytes(texts)
    data = (
        data.lower().translate(bytes.maketrans(separators, b" " * len(separators)))
        + b" " * 8
    )
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    prev_in_word = np.concatenate([[False], in_word[:-1]])
    is_start = in_word > prev_in_word
    is_end = prev_in_word > in_word
    is_start[text_offsets], is_end[text_offsets] = (
        in_word[text_offsets],
        prev_in_word[text_offsets],
    )
    starts = np.flatnonzero(is_start)
    lengths = np.flatnonzero(is_end) - starts
    counts = np.diff(np.searchsorted(starts, text_offsets))
    relative_starts = starts - np.repeat(text_offsets[:-1], counts)
    return (
        _hash_spans(data, starts, lengths),
        counts,
        relative_starts.astype(np.int32),
        lengths.astype(np.int32),
    )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII separators. Starts and lengths are in UTF-8 bytes within each text."""
    slice_results = (
        _split_slice(texts[text_slice], separators)
        for text_slice in split_into_slices(texts)
    )
    hashes, counts, starts, lengths = map(np.concatenate, zip(*slice_results))
    return TokenizedTexts(hashes, counts_to_offsets(counts), starts, lengths)
