"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

import pytest

import corpus_pipeline
from ratemill.llm import corpus
from ratemill.operators.frames import create_local_frame
from tests.llm.samples import generate_text, with_extra_columns
from tests.support import collect_rows

PASSAGE = generate_text(900, 60)
QUESTION = generate_text(901, 20)
CLEAN_DOCS = {seed: generate_text(seed, 40 + seed) for seed in range(40)} | {
    40: None,
    41: "",
    42: generate_text(42, 20_000, 12),
}
LOW_QUALITY_DOCS = {
    seed: generate_text(seed, 60).replace(" ", "$$ ") for seed in range(50, 60)
}
INJECTED_DOCS = {
    60: f"{generate_text(60, 40)}\n{PASSAGE}",
    61: f"{PASSAGE}\n{generate_text(61, 40)}",
    62: CLEAN_DOCS[30],
    63: f"{CLEAN_DOCS[31]} more",
    64: f"{generate_text(64, 40)} {QUESTION}",
}


def write_corpus(spark, corpus_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = create_local_frame(spark, tables.get(name, []), corpus.TABLE_SCHEMAS[name])
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stage_inputs(spark, tmp_path_factory):
    """Run the pipeline and return each stage's input, followed by the final output."""
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (0, CLEAN_DOCS[0]),
        (None, generate_text(70, 50)),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[(doc_id, text, None, None, None) for doc_id, text in texts],
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS), None)
            for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
            if doc_id % 5 < 4
        ],
        benchmark=[(1, QUESTION)],
    )
    inputs = []

    def capture_input(stage):
        def wrapper(session, docs, data_dir):
            docs = (
                docs
                if inputs
                else with_extra_columns(docs, "row", "key", "score", "spans", "length")
            )
            inputs.append(docs.toArrow())
            return stage(session, docs, data_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        packed = corpus_pipeline.run(spark, corpus_dir).toArrow()
    return [*inputs, packed]


def test_each_stage_modifies_only_its_target_documents(stage_inputs):
    texts = [
        dict(collect_rows(table.select(["doc_id", "text"])))
        for table in stage_inputs[:5]
    ]
    changes = [
        {
            doc_id: after.get(doc_id, "gone")
            for doc_id, text in before.items()
            if after.get(doc_id, "gone") != text
        }
        for before, after in zip(texts, texts[1:])
    ]
    assert changes == [
        dict.fromkeys(LOW_QUALITY_DOCS, "gone"),
        {61: generate_text(61, 40), 62: "gone"},
        {63: "gone"},
        {64: f"{generate_text(64, 40)} "},
    ]
    assert [table["doc_id"].to_pylist().count(0) for table in stage_inputs[:5]] == [
        2,
        2,
        2,
        1,
        1,
    ]


def test_preserves_columns_and_updates_n_chars(stage_inputs):
    assert all(
        table.column_names == stage_inputs[0].column_names for table in stage_inputs[:5]
    )
    for row in stage_inputs[4].to_pylist():
        assert row["score"] == "score" and row["n_chars"] == (
            None if row["text"] is None else len(row["text"])
        )


def test_packs_all_remaining_documents(stage_inputs):
    *_, cleaned, packed = stage_inputs
    assert set(packed["doc_id"].to_pylist()) == set(cleaned["doc_id"].to_pylist())
    assert packed.to_pandas().groupby("sequence_id")["length"].sum().max() <= 1024


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()
