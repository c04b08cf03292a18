"""Point-in-time backtests of monthly long-short currency strategies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    when,
)

from ratemill.analytics.macro_reports import join_indicators_as_of
from ratemill.analytics.rate_risk import with_spike_flag
from ratemill.functions.periods import value_at_offset
from ratemill.operators.ranking import rank_within_groups
from ratemill.plans.rate_series import country_month_window, read_series, with_returns
from ratemill.scratch import materialize
from ratemill.sources.inputs import Inputs

STRATEGIES = ("momentum", "inflation", "unemployment")
# Absolute values below this threshold are treated as floating-point error.
ZERO_TOLERANCE = 1e-12


def _build_signals(series: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """Return each non-null `signal` per country and month, with the currency's one-month forward return as `gain`.

    The return is zero if the next month is missing or either month is flagged as a spike (a data entry error).
    """
    returns_df = with_returns(with_spike_flag(series))
    next_month_return = value_at_offset(
        when(~col("is_spike"), col("log_return")), country_month_window(), 1
    )
    gain = coalesce(when(~col("is_spike"), -next_month_return), lit(0.0))
    momentum = col("yearly_change_pct").cast("double")
    gains_df = returns_df.select(
        "country_code", "month_start", gain.alias("gain"), momentum.alias("momentum")
    )
    joined_df = gains_df.join(
        join_indicators_as_of(series, raw_indicators), ["country_code", "month_start"]
    )
    return joined_df.unpivot(
        ["month_start", "gain"], list(STRATEGIES), "strategy", "signal"
    ).dropna(subset="signal")


def _snap_column_to_zero(name: str) -> Column:
    return when(F.abs(name) < ZERO_TOLERANCE, 0.0).otherwise(col(name)).alias(name)


def backtest(
    series: DataFrame, raw_indicators: DataFrame, country_count: int
) -> DataFrame:
    """Backtest going long currencies below the median signal and short those above it, rebalancing monthly.

    Returns one row per strategy and closing month with both long and short positions. Ignores interest and costs.
    """
    series = materialize(series)
    signals_df = _build_signals(series, raw_indicators).filter(
        col("month_start") < series.agg(F.max("month_start")).scalar()
    )
    ranked_df = rank_within_groups(
        signals_df, ["strategy", "month_start"], "signal", country_count
    )
    is_long = 2 * (col("smaller") + col("equal")) <= col("group_size")
    is_short = 2 * col("smaller") >= col("group_size")
    monthly_returns_df = ranked_df.groupBy(
        "strategy", add_months("month_start", 1).alias("month_start")
    ).agg(
        count_if(is_long).alias("longs"),
        count_if(is_short).alias("shorts"),
        (avg(when(is_long, col("gain"))) - avg(when(is_short, col("gain")))).alias(
            "strategy_return"
        ),
    )
    running_window = Window.partitionBy("strategy").orderBy("month_start")
    cumulative_return = col("cumulative_return")
    return (
        monthly_returns_df.filter("longs > 0 AND shorts > 0")
        .withColumn("cumulative_return", F.sum("strategy_return").over(running_window))
        .withColumn(
            "drawdown",
            greatest(F.max(cumulative_return).over(running_window), lit(0.0))
            - cumulative_return,
        )
        .withColumns(
            {
                name: _snap_column_to_zero(name)
                for name in ("strategy_return", "cumulative_return", "drawdown")
            }
        )
    )


def fx_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative returns for the momentum, inflation and unemployment strategies."""
    inputs = Inputs(spark, data_dir)
    return backtest(
        read_series(spark, data_dir), inputs.raw_indicators, inputs.countries.count()
    )
