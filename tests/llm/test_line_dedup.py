import random

import pytest
from pyspark.sql.functions import col

from ratemill.llm import queries
from ratemill.llm.line_dedup import (
    WinnowingConfig,
    deduplicate_lines,
    remove_repeated_lines,
    winnow,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_rows


def brute_force_line_dedup(rows, config):
    """Deduplicate lines by checking every window of up to `min_lines` lines against all earlier windows."""
    seen = set()
    for doc_id, text in rows:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (line_number, line.strip(" \t\r\x0b\x0c"))
            for line_number, line in enumerate(lines)
            if words_of(line)
        ]
        for start in range(len(non_blank)):
            for end in range(
                start + 1, min(start + config.min_lines, len(non_blank)) + 1
            ):
                line_numbers, window = zip(*non_blank[start:end])
                if window in seen and (
                    len(window) == config.min_lines
                    or len(words_of(" ".join(window))) >= config.min_words
                ):
                    removed.update(line_numbers)
                seen.add(window)
        deduplicated = text and "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        yield doc_id, deduplicated, sorted(removed)


@pytest.mark.parametrize(
    "rule", [WinnowingConfig(1), WinnowingConfig(3, 8), WinnowingConfig(5, 12)]
)
def test_fingerprint_dedup_matches_brute_force(spark, built_in_only, rule):
    rng = random.Random(0)
    line_pool = [
        "",
        " ",
        "a",
        "a\r",
        "b",
        "c",
        "d e",
        generate_text(1, 4),
        generate_text(2, 5),
        generate_text(3, 9),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(300)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                generate_text(4, 20_000, 4),
                f"new\n{generate_text(4, 20_000, 4)}",
            ]
        ),
        (None, texts[1]),
    ]
    result = remove_repeated_lines(documents(spark, rows[::-1]), rule)
    assert_rows(built_in_only(result), brute_force_line_dedup(rows, rule))


def test_winnowing_subsamples_short_lines_and_covers_every_window(spark):
    lines = spark.sql(
        "SELECT transform(sequence(1, 1000), n -> struct(xxhash64(n) AS hash, 1 AS words)) AS lines"
    )
    positions = sorted(
        lines.select(winnow(col("lines"), WinnowingConfig(min_lines=7))).first()[0]
    )
    assert (
        len(positions) < 300
        and max(end - start for start, end in zip([-1, *positions], [*positions, 1000]))
        <= 7
    )


def test_drops_emptied_documents_and_preserves_duplicate_rows_and_extra_columns(spark):
    text = generate_text(1, 30, 10)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text}\n\n"),
        (3, f"own\n{text}"),
        (4, None),
        (5, ""),
    ]
    result = deduplicate_lines(documents(spark, rows, "key", "removed"))
    assert_rows(
        result,
        [
            (*row, "key", "removed")
            for row in [(1, text), (1, text), (3, "own"), (4, None), (5, "")]
        ],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample):
    rows = sorted(read_sample_rows(sample, "documents", "doc_id", "text"))
    assert_rows(
        queries.deduplicated_lines(spark, sample),
        brute_force_line_dedup(rows, WinnowingConfig()),
    )
