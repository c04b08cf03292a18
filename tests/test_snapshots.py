"""Tests for publishing version history to the snapshots layer."""

from functools import partial

import pyarrow.parquet as pq

from ratemill.jobs.reporting import HISTORY, publish_history
from ratemill.operators.versions import versions
from ratemill.plans import indicator_series
from ratemill.warehouse.tables import RAW_INDICATORS
from tests.support import list_data_files, make_raw_indicator, table


def test_publish_history_limits_rows_per_task(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        indicator_series, "versions", partial(versions, rows_per_task=500)
    )
    rows = [make_raw_indicator(f"C{index}", "X", 2020, 1.5) for index in range(10_000)]
    warehouse.append(RAW_INDICATORS, table(spark, "indicator_raw", rows))
    publish_history(warehouse)
    assert warehouse.published("snapshots", HISTORY.name).filter(
        "is_current"
    ).count() == len(rows)
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in list_data_files(warehouse.path(HISTORY))
        )
        < 600
    )
