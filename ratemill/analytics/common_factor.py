"""Common dollar factor: the leading component of monthly returns across all currencies."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from ratemill.functions.periods import month_start
from ratemill.operators.frames import create_local_frame
from ratemill.operators.vectors import sum_over_blocks, to_matrix
from ratemill.plans.rate_series import log_returns, read_series, return_vectors
from ratemill.scratch import Scratch

# Clip returns to this magnitude so that a single devaluation is not mistaken for a global move.
RETURN_LIMIT = 0.1


def _compute_gram_matrix(vectors: DataFrame, months: list[int]) -> np.ndarray:
    def compute_block_gram(block: pd.DataFrame) -> np.ndarray:
        returns = to_matrix(block, months).clip(-RETURN_LIMIT, RETURN_LIMIT)
        return returns.T @ returns

    return sum_over_blocks(vectors, compute_block_gram, (len(months), len(months)))


def compute_common_factor(returns: DataFrame) -> DataFrame:
    """Compute the leading right singular vector of the country-by-month returns matrix.

    This equals the leading eigenvector of the month-by-month Gram matrix, which Spark aggregates over
    countries. The size of the Gram matrix depends only on the number of months.
    """
    with Scratch(returns.sparkSession) as scratch:
        vectors = scratch.keep(return_vectors(returns))
        currency_counts = dict(
            vectors.select(explode("positions").alias("month"))
            .groupBy("month")
            .count()
            .collect()
        )
        months = sorted(currency_counts)
        gram = _compute_gram_matrix(vectors, months)

    rows = []
    if gram.trace() > 0:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        factor = eigenvectors[:, -1]
        factor = factor * np.sign(factor[np.abs(factor).round(12).argmax()])
        explained_share = eigenvalues[-1] / gram.trace()
        rows = [
            (month, currency_counts[month], value, explained_share)
            for month, value in zip(months, factor)
        ]
    schema = "month int, currencies bigint, factor double, explained_share double"
    result = create_local_frame(returns.sparkSession, rows, schema)
    return result.select(
        month_start(col("month")).alias("month_start"), *result.columns[1:]
    )


def fx_common_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly common dollar factor and the share of total variation it explains."""
    return compute_common_factor(log_returns(read_series(spark, data_dir)))
