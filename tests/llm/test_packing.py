import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratemill.llm import corpus, queries
from ratemill.llm.packing import PackingConfig, assemble_sequences, pack_documents
from ratemill.llm.tokens import tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(corpus.TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def check_sequence_lengths(packed, capacity):
    """Assert that each sequence's chunks are contiguous and fit within capacity, then return the sequence lengths."""
    chunks = packed.to_pandas().fillna({"length": 0}).sort_values(["offset", "length"])
    lengths = chunks.groupby("sequence_id")["length"]
    assert (
        lengths.cumsum() - chunks["length"] == chunks["offset"]
    ).all() and lengths.sum().max() <= capacity
    return lengths.sum()


def test_sequences_preserve_all_tokens_of_edge_case_documents(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, generate_text(1, 5000, 9)]),
        (None, "one"),
        (3, "one"),
    ]
    docs = documents(spark, rows, "ids", "weight", "bin", "offset")
    packed = pack_documents(
        docs, tokenizer_path(corpus.TOKENIZER_FILE), 2, PackingConfig(capacity=16)
    )
    chunks = packed.toArrow()
    assert_rows(chunks.select(range(5)), compute_expected_chunks(rows, 16))
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in assemble_sequences(packed).toArrow().to_pylist()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == check_sequence_lengths(chunks, 16).to_dict()
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in chunks.to_pylist()
    )


def test_underfull_bins_merge_over_several_levels(spark):
    rng = random.Random(0)
    rows = [(index % 500, " a" * rng.randrange(11)) for index in range(600)] + [
        (0, " a" * 99)
    ] * 2
    config = PackingConfig(capacity=100, fan_in=6, residuals=3, leaf_bytes=200)
    packed = pack_documents(
        documents(spark, rows), tokenizer_path(corpus.TOKENIZER_FILE), 2, config
    ).toArrow()
    assert_rows(packed.select(range(5)), compute_expected_chunks(rows, 100))
    # Before merging, each of the roughly 200 leaves has a bin that is about 20% full.
    assert check_sequence_lengths(packed, 100).mean() >= 85


def test_empty_input(spark):
    assert corpus.pack_for_training(documents(spark, [])).isEmpty()


def test_rejects_zero_capacity():
    with pytest.raises(ValueError, match="room"):
        PackingConfig(capacity=0)


def test_sample_packing_is_near_optimal(spark, sample):
    packed = queries.packed_pieces(spark, sample).toArrow()
    expected = compute_expected_chunks(
        read_sample_rows(sample, "documents", "doc_id", "text"), 1024
    )
    assert_rows(
        packed.select(range(5)),
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected],
    )
    assert check_sequence_lengths(packed, 1024).mean() >= 0.99 * 1024
