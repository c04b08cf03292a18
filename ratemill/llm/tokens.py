"""Tokenize a shard's texts and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from ratemill.llm.shards import (
    byte_mask,
    expand_runs,
    counts_to_offsets,
    release_memory,
    text_bytes,
)

PIECES_DDL = "piece int, start long, length long, ids binary"

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Alphabets, punctuation, kana, Han and Hangul, which libraries classify consistently across Unicode versions.
_STABLE_UNICODE_RANGES = (
    r"\x00-\u07ff\u2000-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"
)
_WORDS_PER_CALL = 256


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks for a plain byte-level BPE with ids in merge order. Return None for other tokenizers."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model.get("type"), pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        or not all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
    ):
        return None
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    # The vocabulary maps visible Latin-1 bytes to themselves, and the rest to consecutive code points from 256.
    visible_bytes = [
        code for code in range(256) if chr(code).isprintable() and chr(code) != " "
    ]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(visible_bytes)), 256)
    )
    tokens = [*map(chr, [*visible_bytes, *codepoint_to_byte]), *merged_tokens]
    if ids != sorted(set(ids)) or not all(token in model["vocab"] for token in tokens):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


class Encoder:
    """Encodes Arrow arrays with a `tokenizers` definition, without special tokens, padding or truncation.

    A byte-level BPE always starts a new token at a space followed by non-whitespace, so texts are split there and only
    the distinct words are encoded. Input with no added tokens and no characters outside `_STABLE_UNICODE_RANGES` uses
    `tiktoken`, which applies the same merges ten times faster. Other tokenizer types encode each text in full.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        ranks = _merge_ranks(config) or {}
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._merges = ranks and Encoding(
            "merges",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._unusual = re.compile(
            "|".join([f"[^{_STABLE_UNICODE_RANGES}]", *map(re.escape, added_tokens)])
        )
        excluded_bytes = _UNICODE_SPACE_LEAD_BYTES + b"".join(
            token.encode()[:1] for token in added_tokens
        )
        self._word_leads = bytes(
            code for code in range(ord("!"), 256) if code not in excluded_bytes
        )
        vocab = ranks | added_tokens
        self._token_bytes = np.zeros(max(vocab.values(), default=0) + 1, np.int32)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Null texts produce no tokens."""
        if not self._merges:
            return self._encode_whole(texts.fill_null(""))
        words, word_offsets = self._cut_into_words(texts)
        release_memory()
        _, offsets, ids = (
            self._encode_words(words.dictionary).take(words.indices).buffers()
        )
        offsets = np.frombuffer(offsets, np.int64)[word_offsets] // 4
        return np.frombuffer(ids, "<u4", offsets[-1]), offsets

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words as one dictionary-encoded array, and each text's offset into it."""
        data, offsets = text_bytes(texts)
        boundaries = self._word_starts(data, offsets)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return _to_string_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _word_starts(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of length `len(data) + 1` marking spaces followed by a word's lead byte in the same text."""
        padded = data + b"  "
        is_start = (
            byte_mask(padded, b" ")[:-1] & byte_mask(padded, self._word_leads)[1:]
        )
        is_start[offsets - 1] = False
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then recover each word's ids from the byte lengths of the tokens."""
        data, offsets = text_bytes(words)
        continues_batch = self._word_starts(data, offsets)[offsets]
        continues_batch[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(_to_string_array(data, offsets[~continues_batch]))
        return _to_binary_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = list(map(self._encode_one, texts.to_pylist()))
        return np.concatenate([np.zeros(0, "<u4"), *ids_per_text]), counts_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_one(self, text: str) -> np.ndarray:
        if self._merges and not self._unusual.search(text):
            return self._merges.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        )


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(ids.itemsize * offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_string_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_into_pieces(
    ids: np.ndarray, offsets: np.ndarray, max_length: int, eos_id: int
) -> tuple[np.ndarray, dict]:
    """Append `eos_id` to each encoded text and split it into pieces of at most `max_length` tokens.

    Return the index of each piece's source text and the `PIECES_DDL` columns.
    """
    ids = np.insert(ids, offsets[1:], eos_id)
    token_counts = np.diff(offsets) + 1
    doc_indices, piece_indices = expand_runs(-(-token_counts // max_length))
    ends = (token_counts[doc_indices] - 1) % max_length + 1 + piece_indices * max_length
    lengths = np.minimum(ends, max_length)
    position_cols = {
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    return doc_indices, position_cols | {
        "ids": _to_binary_array(ids, counts_to_offsets(lengths))
    }
