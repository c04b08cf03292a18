"""Registry of all queries that can run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratemill.analytics import (
    common_factor,
    currency_blocs,
    indicator_reports,
    macro_reports,
    rate_reports,
    rate_risk,
    regressions,
    similar_currencies,
    strategies,
)
from ratemill.jobs import (
    build,
    cycle,
    exports,
    fetch,
    file_loads,
    indicator_refresh,
    intake,
    rate_backfill,
    rate_refresh,
    reporting,
    scorecard,
    training,
    workflow,
)
from ratemill.learning import forecast, imputation, peer_groups, regimes
from ratemill.plans import indicator_series, rate_series
from ratemill.quality import completeness, consistency, profiles, suites
from ratemill.streaming import indicators, monitoring, rates

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        build.warehouse_build,
        build.stg_exchange_rate,
        build.stg_indicator,
        build.fct_usd_avg,
        build.fct_indicator,
        build.dim_countries,
        build.dim_indicators,
        exports.indicator_export,
        exports.fx_csv_round_trip,
        fetch.fx_source_fetch,
        fetch.indicator_source_fetch,
        fetch.indicator_paged_fetch,
        file_loads.staged_file_validation,
        file_loads.fx_file_load,
        file_loads.indicator_file_load,
        indicator_refresh.indicator_refresh,
        indicator_refresh.indicator_upsert,
        intake.fx_flatten,
        intake.indicator_flatten,
        intake.response_triage,
        rate_backfill.fx_refresh_restart,
        rate_refresh.fx_refresh,
        rate_refresh.fx_upsert,
        rate_refresh.fct_usd_avg_incremental,
        reporting.country_year_panel,
        reporting.indicator_history,
        reporting.fx_quality_gate,
        workflow.full_refresh,
        cycle.fetch_to_marts,
        scorecard.warehouse_scorecard,
        indicator_series.indicator_latest,
        rate_series.fx_monthly_series,
        rate_series.fx_returns,
        completeness.fx_symbol_audit,
        completeness.fx_backfill_plan,
        completeness.source_freshness,
        completeness.indicator_coverage,
        completeness.indicator_page_audit,
        consistency.mart_integrity,
        consistency.country_name_variants,
        profiles.raw_column_profile,
        profiles.indicator_heavy_keys,
        profiles.indicator_load_sketches,
        suites.fx_quality_suite,
        suites.fx_quality_violations,
        suites.indicator_quality_suite,
        suites.date_shape_check,
        common_factor.fx_common_factor,
        currency_blocs.fx_currency_blocs,
        indicator_reports.indicator_interpolation,
        indicator_reports.indicator_growth,
        indicator_reports.indicator_rankings,
        indicator_reports.indicator_quantiles,
        indicator_reports.indicator_revisions,
        indicator_reports.gdp_trend_cycle,
        macro_reports.fx_real_rate_index,
        macro_reports.fx_point_in_time_join,
        macro_reports.devaluation_event_study,
        macro_reports.region_rollup,
        rate_reports.fx_gap_fill,
        rate_reports.fx_period_summary,
        rate_reports.fx_cross_rates,
        rate_reports.fx_top_movers,
        rate_risk.fx_rolling_volatility,
        rate_risk.fx_smoothed_volatility,
        rate_risk.fx_max_drawdown,
        rate_risk.fx_peg_spells,
        rate_risk.fx_spike_detection,
        regressions.fx_macro_regression,
        regressions.fx_robust_regression,
        regressions.fx_fixed_effects,
        similar_currencies.fx_similar_currencies,
        strategies.fx_strategy_backtest,
        training.devaluation_classifier,
        forecast.fx_forecast,
        imputation.indicator_imputation,
        training.inflation_nowcast,
        peer_groups.country_clusters,
        regimes.fx_regime_detection,
        indicators.indicator_stream_append,
        indicators.indicator_stream_latest,
        monitoring.source_stream_health,
        monitoring.fx_stream_recovery,
        rates.fx_stream_upsert,
        rates.fx_stream_yearly_avg,
        rates.fx_stream_move_alerts,
    )
}
