"""Tests for URL filtering. All URLs are synthetic."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from ratemill.llm import corpus, queries
from ratemill.llm.url_filter import RULES_DDL, classify_urls
from ratemill.operators.frames import create_local_frame
from tests.llm.samples import read_sample_rows, with_extra_columns

PAGES_SCHEMA = "page_id long, url string"
# Maps each URL to its expected host, path and highest-priority matching rule.
EXPECTED_URL_PARTS = {
    "https://WWW.Example.NET/en/1?x=/de/#y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://example.net?to=http://a.org/fr/": ("example.net", "", None),
    "http://example.net:80/de/": ("example.net:80", "/de/", None),
    "x://org/fr/\U0001f600\n": ("org", "/fr/\U0001f600\n", "org/fr/"),
    "http://tied.example/": ("tied.example", "/", "tied.example/"),
    "http://long.example/" + "ab" * 20_000: ("long.example", "/" + "ab" * 20_000, None),
    "example.net/de/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_rules_take_precedence_and_models_generalise_to_unmatched_hosts(
    spark, built_in_only
):
    matched_urls = [f"http://casino{n}.net/win{n}" for n in range(60)]
    matched_urls += [f"http://library{n}.org/fr/books{n}" for n in range(60)]
    unmatched_urls = {
        "http://casino7.info/win3": "block",
        "http://library7.info/books3": "allow",
    }
    urls = [*EXPECTED_URL_PARTS, *matched_urls, *unmatched_urls, *unmatched_urls]
    rules = [
        *corpus.URL_RULES,
        ("allow", "tied.example", "/"),
        ("block", "Tied.example", "/"),
        ("maybe", "info", "/"),
    ]
    pages = with_extra_columns(
        create_local_frame(spark, [(None, url) for url in urls], PAGES_SCHEMA).coalesce(
            2
        ),
        "url_id",
        "host",
    )
    result = (
        built_in_only(classify_urls(pages, create_local_frame(spark, rules, RULES_DDL)))
        .toArrow()
        .to_pylist()
    )

    assert len(result) == len(urls) and all(row["url_id"] == "url_id" for row in result)
    by_url = {row["url"]: row for row in result}
    assert {
        url: (by_url[url]["host"], by_url[url]["path"], by_url[url]["rule"])
        for url in EXPECTED_URL_PARTS
    } == EXPECTED_URL_PARTS
    assert by_url["http://tied.example/"]["verdict"] == "block"
    assert {url: by_url[url]["verdict"] for url in unmatched_urls} == unmatched_urls


@pytest.mark.parametrize(
    "urls", [[], ["http://a.net/x", "http://b.net/y", "http://a.info/x"]]
)
def test_uses_only_rules_when_a_class_has_no_examples(spark, urls):
    result = classify_urls(
        create_local_frame(spark, enumerate(urls), PAGES_SCHEMA),
        create_local_frame(spark, corpus.URL_RULES, RULES_DDL),
    )
    expected = {(url, "block" if ".net" in url else "allow", None) for url in urls}
    assert (
        set(result.select("url", "verdict", "block_probability").collect()) == expected
    )


def test_scores_match_reference_witten_bell_models(spark, sample):
    urls = dict(read_sample_rows(sample, "pages", "page_id", "url"))
    result = queries.url_verdicts(spark, sample).collect()

    def extract_ngrams(url):
        padded = "\x02" * 4 + url.partition("://")[2].lower() + "\x03"
        return [
            ([padded[index - depth : index] for depth in range(5)], padded[index])
            for index in range(4, len(padded))
        ]

    counts = defaultdict(Counter)
    for row in result:
        if row.rule and zlib.crc32(urls[row.page_id].encode()) % 5:
            for contexts, character in extract_ngrams(urls[row.page_id]):
                for context in contexts:
                    counts[row.verdict, context][character] += 1

    def compute_probability(verdict, contexts, character):
        prob = 1 / (len(counts["allow", ""] | counts["block", ""]) + 1)
        for successors in (counts[verdict, context] for context in contexts):
            if successors.total() >= 2:
                prob = (successors[character] + len(successors) * prob) / (
                    successors.total() + len(successors)
                )
        return prob

    assert len(result) == len(urls)
    for row in result:
        ngrams = extract_ngrams(urls[row.page_id])
        log_ratios = [
            math.log(
                compute_probability("block", *ngram)
                / compute_probability("allow", *ngram)
            )
            for ngram in ngrams
        ]
        assert row.log_ratio == pytest.approx(sum(log_ratios) / len(log_ratios))
    held_out = [
        row
        for row in result
        if row.rule and not zlib.crc32(urls[row.page_id].encode()) % 5
    ]
    assert sum(
        (row.block_probability > 0.5) == (row.verdict == "block") for row in held_out
    ) >= 0.7 * len(held_out)
