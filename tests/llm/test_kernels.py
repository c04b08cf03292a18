"""The NumPy work inside tasks, against plain Python."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratemill.llm import packed, quality_classifier
from ratemill.llm.fm_index import FMIndex, build_suffix_array
from ratemill.llm.packing import best_fit_decreasing
from ratemill.llm.seating import MAX_PRECOMPUTED_COUNT, PitmanYorParams
from ratemill.llm.shards import (
    iter_shards,
    split_into_slices,
    sort_with_indices,
    split_words,
)
from ratemill.llm.tokens import Encoder, tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, words_of

HYPOTHESIS_SETTINGS = settings(max_examples=150)
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "B",
    "é",
    "\xa0",
    "\u2003",
    "\x00",
    "'s",
    "1",
    "!",
    "<|endoftext|>",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=8,
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:])
    expected = [words_of(text) for text in texts]
    flat = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert words.lengths.tolist() == [len(word.encode()) for word in flat]
    assert len(set(flat)) == len(set(words.hashes)) == len(set(zip(flat, words.hashes)))


def test_shards_are_bounded_and_keep_every_row_in_order():
    weights = [None, 0, 5000, 300, 300, 300, 1, 900]
    batches = [
        pa.record_batch({"weight": pa.array(weights[start : start + 3], pa.int32())})
        for start in (0, 3, 6, 9)
    ]
    shards = [shard["weight"].to_pylist() for shard in iter_shards(batches, 1000)]
    assert shards == [[None, 0, 5000], [300, 300, 300], [1, 900]]


@pytest.mark.parametrize(
    "values", [[], [0], [1, 2**40], [[1, 300], [0, 70_000]], [[], []], [0.5, -1.0]]
)
def test_packing_an_array_loses_nothing(values):
    np.testing.assert_array_equal(
        packed.unpack(packed.pack(np.array(values))), np.array(values), strict=True
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from([0, 1, 2**63, 2**64 - 3, 2**64 - 2, 2**64 - 1])
        | st.integers(0, 9)
    )
)
def test_keys_that_differ_only_in_their_last_bits_are_sorted_too(keys):
    ordered, order = sort_with_indices(np.array(keys, np.uint64))
    assert (ordered.tolist(), order.tolist()) == (
        sorted(keys),
        sorted(range(len(keys)), key=keys.__getitem__),
    )


def test_keys_may_use_all_64_bits():
    keys = np.array([0, 0, 7, 2**64 - 1], np.uint64)
    assert packed.unpack_keys(packed.pack_keys(keys)).tolist() == keys.tolist()


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.text("ab", max_size=70), min_size=1, max_size=4),
    st.lists(st.text("abc", min_size=1, max_size=5)),
)
def test_the_index_locates_every_occurrence(texts, phrases):
    index = FMIndex(split_words(pa.array([" ".join(text) for text in texts])))
    asked = split_words(pa.array([" ".join(phrase) for phrase in phrases], pa.string()))
    found = zip(
        *index.locate(*index.search(asked.hashes, asked.offsets[1:], asked.counts))
    )
    places = [
        (number, at) for number, text in enumerate(texts) for at in range(len(text))
    ]
    expected = [
        (k, n, at)
        for k, phrase in enumerate(phrases)
        for n, at in places
        if texts[n].startswith(phrase, at)
    ]
    assert sorted(found) == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    plain = Tokenizer.from_file(tokenizer_path(request.param))
    return plain, Encoder(plain.to_str())


@HYPOTHESIS_SETTINGS
@given(TEXTS)
@example([*EDGE_CASE_TEXTS, generate_text(1, 2000, 7), "trailing  ", "next"])
@example(
    [
        f"e{each}s 1{each}0 .{each}. {each}\n\n{each}"
        for each in map(chr, [*range(0x800), *range(0x2000, 0x2070)])
    ]
)
def test_encoding_by_distinct_words_gives_the_tokenizers_own_ids(encoders, texts):
    plain, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        plain.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_an_item_goes_to_the_fullest_bin_with_room():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2, 1], [9, 0, 0, 5, 7])


def test_stirling_numbers_sum_the_seatings():
    rest = 1 - 0.75
    assert np.exp(PitmanYorParams(0.75, 1).log_stirling(3)[3]) == pytest.approx(
        [0, rest * (1 + rest), 3 * rest, 1]
    )


@pytest.mark.parametrize("customers", [2, 40, MAX_PRECOMPUTED_COUNT + 1, 1500])
@pytest.mark.parametrize("appeal", [0.01, 2, 60, 5000])
def test_tables_are_drawn_from_their_conditional_distribution(customers, appeal):
    prior = PitmanYorParams(0.8, 1)
    choices = np.arange(customers + 1)
    weights = prior.log_stirling(customers)[customers] + choices * np.log(appeal)
    chances = np.exp(weights - np.logaddexp.reduce(weights))
    mean = chances @ choices
    drawn = prior.draw_tables(
        np.full(20_000, customers), appeal, np.random.default_rng(0)
    )
    assert 1 <= drawn.min() and drawn.max() <= customers
    mean_error, spread_error = (
        (0.02, 0.03) if customers <= MAX_PRECOMPUTED_COUNT else (0.05, 0.25)
    )
    assert drawn.mean() == pytest.approx(mean, rel=mean_error)
    assert drawn.std() == pytest.approx(
        np.sqrt(chances @ (choices - mean) ** 2), rel=spread_error, abs=0.02
    )


def test_the_linear_time_score_equals_the_sum_over_all_pairs():
    rows = quality_classifier.extract_text_features(
        pa.array([generate_text(1, 30), None]), pa.array([[5], [-9]])
    )
    weights, *factors = np.random.default_rng(0).normal(
        size=(4, quality_classifier.N_FEATURES)
    )
    logits, _ = quality_classifier.FactorisationMachine(
        0.5, weights, np.array(factors)
    ).logits(rows)
    for logit, start, end in zip(logits, rows.offsets, rows.offsets[1:]):
        indices = rows.indices[start:end]
        values = rows.values[start:end]
        vectors = np.array(factors)[:, indices] * values
        assert logit == pytest.approx(
            0.5 + weights[indices] @ values + np.triu(vectors.T @ vectors, 1).sum()
        )


def test_interactions_learn_what_no_linear_model_can():
    tags = [[one, 2 + two] for one in (0, 1) for two in (0, 1)]
    rows = quality_classifier.extract_text_features(
        pa.array(["same text"] * 4), pa.array(tags)
    )
    model = quality_classifier.fit(
        rows, np.array([0.0, 1, 1, 0]), quality_classifier.TrainingConfig()
    )
    assert (model.logits(rows)[0] * [-1, 1, 1, -1] > 2).all()


def test_slices_of_a_shard_hold_every_text_whole_and_change_no_word():
    texts = pa.array(
        [
            "Long text " * 60_000,
            None,
            "",
            *(f"text {number} " * 500 for number in range(200)),
            None,
        ]
    )
    slices = split_into_slices(texts)
    assert len(slices) > 2
    assert pa.concat_arrays([texts[some] for some in slices]).equals(texts)
    together = split_words(texts)
    apart = [split_words(texts[row : row + 1]) for row in range(len(texts))]
    for field in ("hashes", "counts", "starts", "lengths"):
        assert np.array_equal(
            getattr(together, field),
            np.concatenate([getattr(words, field) for words in apart]),
        )
    assert split_into_slices(texts[:0]) == [slice(0, 0)]
