"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files ratemill.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Results are checkpointed to the shared directory, so losing
an executor never recomputes an earlier stage. Every stage except the last preserves its input columns.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ratemill.llm import corpus
from ratemill.llm.decontamination import decontaminate
from ratemill.llm.frames import Workspace
from ratemill.llm.jaccard_join import deduplicate_by_similarity
from ratemill.llm.line_dedup import deduplicate_lines
from ratemill.llm.quality_classifier import filter_by_quality, train_classifier
from ratemill.session import build_session


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if present, after the text has changed. Null text gives a null count."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier and drop documents scoring below 0.7. Keep all documents if none are labelled."""
    model = train_classifier(
        docs, corpus.read_quality_labels(spark, data_dir), corpus.QUALITY_TRAINING
    )
    return filter_by_quality(docs, model, corpus.QUALITY_THRESHOLD)


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen spans of three lines or fifty words, and drop documents left empty as a result."""
    return _update_char_count(deduplicate_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first row in each group of exact or near duplicates. Rows with no words are always kept."""
    return deduplicate_by_similarity(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove word 10-grams that appear in the benchmark, and drop documents left empty as a result."""
    return _update_char_count(
        decontaminate(docs, corpus.read_table(spark, data_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per chunk with its token `ids` and sequence position. Null or empty text is one EOS token."""
    return corpus.pack_for_training(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`. An empty table gives an empty result."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = corpus.read_table(spark, data_dir, "documents")
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            # Release the previous checkpoint as soon as the next one is written.
            with stack.pop_all():
                docs = stack.enter_context(Workspace(spark)).keep(
                    stage(spark, docs, data_dir)
                )
        # Packing materializes its own result, so it remains valid after the last checkpoint is released.
        return packing_stage(spark, docs, data_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
