"""Schemas and readers for the corpus tables, and the preprocessing settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.llm.packing import PackingConfig, pack_documents
from ratemill.llm.quality_classifier import TrainingConfig
from ratemill.llm.tokens import tokenizer_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# The only metadata feature is the text length bucket: using the language or source would bias the score.
QUALITY_TRAINING = TrainingConfig(
    metadata=("floor(log2(coalesce(length(text), 0) + 1))",)
)
QUALITY_THRESHOLD = 0.7

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
PACKING = PackingConfig(capacity=1024)

# Each rule is (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the (doc_id, label) rows used to train the quality classifier."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def pack_for_training(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Tokenize documents into chunks of byte-level BPE ids and assign each chunk a position in a packed sequence."""
    return pack_documents(
        docs, tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID, PACKING, with_ids
    )
