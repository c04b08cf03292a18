"""A word-level FM-index (Ferragina and Manzini) over one shard, with vectorized search for batches of phrases."""

import numpy as np

from ratemill.llm.shards import (
    TokenizedTexts,
    expand_runs,
    factorize,
    counts_to_offsets,
    sort_with_indices,
)

# Suffix array sampling interval, in text positions. Locating an occurrence takes fewer steps than this.
SAMPLE_RATE = 16


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The text must end in a unique symbol."""
    size = len(text)
    order = np.empty(size, np.int32)
    rank = np.zeros(size, np.int32)
    unsorted = suffixes = np.arange(size, dtype=np.int32)
    key = text * np.int64(text.max() + 1) + np.roll(text, -1)
    prefix_len = 2
    while len(unsorted):
        key, sort_idx = sort_with_indices(key)
        order[unsorted] = suffixes = suffixes[sort_idx]
        is_boundary = np.concatenate([[True], key[1:] != key[:-1], [True]])
        del key, sort_idx
        rank[suffixes] = np.maximum.accumulate(unsorted * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        key = rank[suffixes] * np.int64(size) + rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return order


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word = self._words[positions >> 6]
        bit_offset = (positions & 63).astype(np.uint64)
        shifted = word >> bit_offset
        return (shifted & 1).astype(bool), self._before[
            positions >> 6
        ] + np.bitwise_count(word ^ (shifted << bit_offset))


class WaveletTree:
    """A wavelet tree with one bit vector per level, in the pointerless matrix layout of Claude and Navarro.

    Each level partitions the symbols by one bit, least significant first, so the leaves are sorted. A descent therefore
    ends at the number of smaller symbols plus the symbol's rank, which is the LF-mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) > 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to its leaf position for the given symbol, defaulting to the symbol stored there."""
        for level, vector in enumerate(self._levels):
            bits, ranks = vector.probe(positions)
            goes_right = bits if symbols is None else symbols >> level & 1
            positions = np.where(goes_right, vector.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase index over tokenized texts. Each text ends in a unique sentinel, so matches never span two texts."""

    def __init__(self, words: TokenizedTexts):
        self._n_texts = len(words.counts)
        self._vocabulary, text = factorize(words.hashes)
        text = np.insert(
            text.astype(np.int32) + self._n_texts,
            words.offsets[1:],
            np.arange(self._n_texts),
        )
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self._text_starts = counts_to_offsets(words.counts + 1)
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, hashes: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the suffix array range matching each phrase `hashes[end - length : end]`."""
        vocab_ids = np.searchsorted(self._vocabulary, hashes)
        in_vocab = np.searchsorted(self._vocabulary, hashes, side="right") > vocab_ids
        bounds = np.repeat([[0], [self._text_starts[-1]]], len(ends), axis=1)
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            pos = ends[active] - step
            bounds[:, active] = (
                self._transform.descend(
                    bounds[:, active], vocab_ids[pos] + self._n_texts
                )
                * in_vocab[pos]
            )
            active = active[
                (bounds[0, active] < bounds[1, active]) & (lengths[active] > step)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(
        self, range_starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the range index, text index and word offset in that text for each match in the `search` ranges."""
        range_ids, rows = expand_runs(counts)
        rows += range_starts[range_ids]
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled, sample_idx = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
        text_ids = np.searchsorted(self._text_starts, positions, side="right") - 1
        return range_ids, text_ids, positions - self._text_starts[text_ids]
