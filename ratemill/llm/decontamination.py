"""Detect and remove benchmark text using an FM-index over each shard of the training corpus.

The corpus is never shuffled. Each task indexes its shards sequentially and searches them for all benchmark windows
(word n-grams). A benchmark of any size is processed in blocks of bounded size, with one corpus pass per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    exists,
    get,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ratemill.functions.binding import let
from ratemill.llm.fm_index import FMIndex
from ratemill.llm.frames import array_sum, columns, materialize, unwrap, wrap
from ratemill.llm.shards import (
    NON_ALPHANUMERIC,
    SHARD_BYTES,
    distinct,
    expand_runs,
    map_shards,
    counts_to_offsets,
    split_words,
)

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
# Number of (document, item) pairs a task generates before deduplicating them.
_PAIRS_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class SearchConfig:
    """Any `window` consecutive words of a benchmark item count as contamination. The other fields control task size."""

    window: int = 10
    shard_bytes: int = SHARD_BYTES
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A window needs at least one word.")


@dataclass(frozen=True)
class _Windows:
    """The word windows of one benchmark block.

    Window `i` covers the `lengths[i]` words before `ends[i]` and belongs to item `item_ids[items[i]]`.
    """

    hashes: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window_size: int) -> "_Windows":
        words = split_words(block["text"].combine_chunks(), NON_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window_size)
        rows, positions = expand_runs(words.counts - lengths + np.sign(lengths))
        ids = (
            block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        ends = words.offsets[rows] + positions + lengths[rows]
        return cls(
            words.hashes,
            ends,
            lengths[rows],
            ids.indices.to_numpy()[rows],
            ids.dictionary,
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[_Windows]:
    """Hash-partition the benchmark and yield blocks of at most `block_bytes`, excluding each block's longest item."""
    items = (
        benchmark.select("item_id", "text").filter(col("text").isNotNull()).distinct()
    )
    item_bytes = octet_length("text") + 16
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= config.block_bytes:
            break
        n_blocks = n_blocks * max_size // config.block_bytes + 1
    for block_idx in range(n_blocks):
        yield _Windows.of(items.filter(block_id == block_idx).toArrow(), config.window)


def _join_texts_to_items(
    texts: np.ndarray, phrases: np.ndarray, phrase_items: np.ndarray, n_items: int
) -> np.ndarray:
    """Join (text, phrase) matches to (phrase, item) pairs and return the distinct (text, item) pairs.

    Both `phrase_items` and the result encode a pair (x, item) as `x * n_items + item`.
    """
    n_phrases = phrases.max(initial=0) + 1
    texts, phrases = np.divmod(distinct(texts * n_phrases + phrases), n_phrases)
    bounds = np.searchsorted(phrase_items, np.arange(n_phrases + 1) * n_items)
    counts = np.diff(bounds)[phrases]
    split_points = np.searchsorted(
        np.cumsum(counts), np.arange(_PAIRS_PER_BATCH, counts.sum(), _PAIRS_PER_BATCH)
    )
    pairs = []
    for batch in np.split(np.arange(len(texts)), split_points):
        rows, offsets = expand_runs(counts[batch])
        pairs.append(
            distinct(
                texts[batch][rows] * n_items
                + phrase_items[bounds[phrases[batch]][rows] + offsets] % n_items
            )
        )
    return distinct(np.concatenate(pairs))


def _search_shard(texts: pa.Array, windows: _Windows) -> dict:
    """Return each text's word count, the spans of all window matches, and the ids of the matched items."""
    words = split_words(texts, NON_ALPHANUMERIC)
    index = FMIndex(words)
    range_starts, counts = index.search(windows.hashes, windows.ends, windows.lengths)
    matched = np.flatnonzero(counts)
    # Identical windows share a suffix range, so deduplicate the ranges to locate each only once.
    ranges = np.array(
        [range_starts[matched], counts[matched], windows.lengths[matched]]
    )
    (range_starts, counts, lengths), window_to_phrase = np.unique(
        ranges, axis=1, return_inverse=True
    )
    phrases, text_ids, first_words = index.locate(range_starts, counts)

    end_words = first_words + lengths[phrases]
    first = words.offsets[text_ids] + first_words
    last = words.offsets[text_ids] + end_words - 1
    fields = [
        first_words,
        end_words,
        words.starts[first],
        words.starts[last] + words.lengths[last],
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["first_word", "end_word", "start", "end"]
    ).take(np.argsort(text_ids))

    n_items = max(len(windows.item_ids), 1)
    phrase_items = distinct(window_to_phrase.ravel() * n_items + windows.items[matched])
    matched_texts, items = np.divmod(
        _join_texts_to_items(text_ids, phrases, phrase_items, n_items), n_items
    )

    def group_by_text(value_to_text: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(value_to_text, minlength=len(texts))), values
        )

    item_ids = group_by_text(matched_texts, windows.item_ids.take(items))
    return {
        "n_words": words.counts,
        "spans": group_by_text(text_ids, spans),
        "item_ids": item_ids,
    }


def _search_block(df: DataFrame, windows: _Windows, shard_bytes: int) -> DataFrame:
    """Append the matches for one benchmark block to the `spans` and `item_ids` of a wrapped DataFrame."""

    def search(shard: pa.RecordBatch) -> dict:
        return _search_shard(shard["before"].field("row").field("text"), windows)

    passthrough = struct("row", "spans", "item_ids").alias("before")
    weighted_df = df.select(passthrough, octet_length("row.text").alias("weight"))
    schema = f"n_words long, spans {_SPANS_TYPE}, item_ids {df.schema['item_ids'].dataType.simpleString()}"
    return map_shards(
        weighted_df, search, schema, shard_bytes, carry="before"
    ).selectExpr(
        "before.row",
        "n_words",
        "before.spans || spans AS spans",
        "array_union(before.item_ids, item_ids) AS item_ids",
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently. A new span begins wherever a start is greater than the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return coalesce(
                get(starts, index).first_word > get(ends, index - 1).end_word, lit(True)
            )

        return zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            lambda left, right: struct(
                left.first_word, right.end_word, left.start, right.end
            ),
        )

    def sort_bounds(*names: str) -> Column:
        return sort_array(
            transform(
                spans, lambda span: struct(*(span[name].alias(name) for name in names))
            )
        )

    end_bounds = sort_bounds("end_word", "end")
    return let(
        sort_bounds("first_word", "start"),
        lambda starts: let(end_bounds, lambda ends: merge(starts, ends)),
    ).cast(_SPANS_TYPE)


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    item_ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    df = wrap(
        docs, spans=array().cast(_SPANS_TYPE), item_ids=array().cast(item_ids_type)
    )
    for block_idx, windows in enumerate(_iter_benchmark_blocks(benchmark, config)):
        # Materialize between passes so that executors hold only one block in memory at a time.
        df = _search_block(
            materialize(df) if block_idx else df, windows, config.shard_bytes
        )
    return df.withColumns(
        {"spans": _merge_spans(col("spans")), "item_ids": sort_array("item_ids")}
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Annotate each document with its matches against a benchmark of (item_id, text) rows.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased. An item with
    fewer words than the window size is treated as a single window. The added columns are:

    - `n_words`, the word count, and `n_hit`, the number of words covered by a matching window;
    - `item_ids`, the sorted distinct ids of the matched items, including a null id;
    - `spans`, the merged matches, as half-open ranges of words and of UTF-8 bytes.

    In both tables, null or empty texts have no words and long texts are not truncated. Each row is evaluated on its
    own text, so duplicate rows get the same result. A window shared by several items counts for all of them. An empty
    benchmark produces no matches, and an empty corpus gives an empty result.
    """
    n_hit = array_sum(transform("spans", lambda span: span.end_word - span.first_word))
    results = {"n_words": col("n_words"), "n_hit": n_hit} | columns("item_ids", "spans")
    return unwrap(_search_documents(docs, benchmark, config), results)


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    def extract_gap(text_bytes: Column, index: Column) -> Column:
        start = coalesce(get(spans, index - 1).end, lit(0))
        end = coalesce(get(spans, index).start, length(text_bytes))
        return substr(
            text_bytes, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    gaps = sequence(lit(0), size(spans))
    segments = let(
        text.cast("binary"),
        lambda text_bytes: transform(gaps, lambda gap: extract_gap(text_bytes, gap)),
    )
    return array_join(segments, marker)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    marker: str = "",
) -> DataFrame:
    """Replace the spans from `find_contamination` with `marker`, and drop fully contaminated documents.

    All other text and columns are unchanged. Using a word as the marker prevents the words on either side of a
    removed span from forming a new matching window.
    """
    spans, text = col("spans"), col("row.text")
    annotated_df = _search_documents(docs, benchmark, config)
    is_fully_contaminated = exists(
        spans, lambda span: span.end_word - span.first_word == col("n_words")
    )
    cleaned_text = when(size(spans) > 0, _replace_spans(text, spans, marker)).otherwise(
        text
    )
    return unwrap(annotated_df.filter(~is_fully_contaminated), {"text": cleaned_text})
