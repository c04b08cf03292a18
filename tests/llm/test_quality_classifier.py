import zlib

import numpy as np
import pytest

from ratemill.llm import queries
from ratemill.llm.quality_classifier import TrainingConfig, classify, train_classifier
from ratemill.operators.frames import create_local_frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_edge_case_scores_depend_only_on_full_text(spark):
    # Simulate low-quality text by inserting symbols between ordinary words.
    labelled = [
        (
            seed,
            (
                generate_text(seed, 60)
                if seed % 2
                else generate_text(seed, 60).replace(" ", "$$ ")
            ),
        )
        for seed in range(60)
    ]
    labels = [(seed, seed % 2) for seed in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    noise_with_clean_prefix = (
        f"{generate_text(70, 2000)} {generate_text(71, 30_000).replace(' ', '$$ ')}"
    )
    unlabelled = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, noise_with_clean_prefix, generate_text(72, 3000)]
    ]
    docs = documents(
        spark, labelled + labelled[:3] + unlabelled, "label", "weight", "key", "score"
    )
    config = TrainingConfig(metadata=["nullif(label, 'label')"], max_documents=50)
    scored = classify(
        docs,
        train_classifier(
            docs, create_local_frame(spark, labels, LABELS_SCHEMA), config
        ),
        2000,
    ).collect()

    scores = {row.text: row.score for row in scored}
    assert len(scored) == 73 and all(
        0 <= row.score == scores[row.text] <= 1 and row.key == "key" for row in scored
    )
    assert all((scores[text] >= 0.7) == seed % 2 for seed, text in labelled)
    assert (
        scores[None] == scores[""]
        and scores[noise_with_clean_prefix]
        < 0.3
        < 0.7
        < scores[generate_text(72, 3000)]
    )


def test_model_without_labels_accepts_documents_and_handles_empty_input(spark):
    model = train_classifier(
        documents(spark, []), create_local_frame(spark, [], LABELS_SCHEMA)
    )
    assert classify(
        documents(spark, [(1, "text")]), model
    ).first().score == pytest.approx(0.8)
    assert classify(documents(spark, []), model).isEmpty()


def test_sample_held_out_recall_per_class(spark, sample):
    scored = queries.quality_scores(spark, sample).collect()
    labels = dict(read_sample_rows(sample, "labels", "doc_id", "quality"))
    assert len(scored) == len(read_sample_rows(sample, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    for label in (0, 1):
        held_out = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.95
