"""Queries that run each corpus operator on its full input table. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from ratemill.llm import corpus, url_filter
from ratemill.llm.corpus import read_table
from ratemill.llm.decontamination import find_contamination
from ratemill.llm.jaccard_join import find_similarity_classes
from ratemill.llm.language_model import score_documents
from ratemill.llm.line_dedup import remove_repeated_lines
from ratemill.llm.pseudonyms import pseudonymise
from ratemill.llm.quality_classifier import classify, train_classifier
from ratemill.llm.quality_rules import apply_quality_rules
from ratemill.operators.frames import create_local_frame

SECRET_CONFIG_KEY = "spark.ratemill.pseudonyms.secret"
# For demos only: this secret is public, so anyone can reverse pseudonyms generated with it.
DEMO_SECRET = "public trial secret"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Documents with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language and source limits."""
    results_df = apply_quality_rules(
        read_table(spark, data_dir, "documents").drop("n_chars")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failed_signals"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at 75% Jaccard similarity of five-word shingles."""
    return find_similarity_classes(_read_texts(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text, using the secret in `spark.ratemill.pseudonyms.secret`."""
    pseudonymised_df = pseudonymise(
        _read_texts(spark, data_dir), spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    )
    return pseudonymised_df.withColumn(
        "n_replaced", size("replaced_kinds").cast("long")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of three lines or fifty words from each text, and report their line numbers."""
    return remove_repeated_lines(_read_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return corpus.pack_for_training(_read_texts(spark, data_dir), with_ids=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, using the longest matching URL rule or, if none, the character models."""
    rules_df = create_local_frame(spark, corpus.URL_RULES, url_filter.RULES_DDL)
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, from a model trained with 25% of the labels held out."""
    docs = _read_texts(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    model = train_classifier(
        docs,
        corpus.read_quality_labels(spark, data_dir).filter(~is_held_out),
        corpus.QUALITY_TRAINING,
    )
    predicted = (col("score") >= corpus.QUALITY_THRESHOLD).cast("int")
    return classify(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark: word count, digest of matched item ids, and spans."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a model trained with 10% of documents held out."""
    scored_df = score_documents(_read_texts(spark, data_dir), train=~_in_fold(0, 10))
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scored_df.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "perplexity"
    )
