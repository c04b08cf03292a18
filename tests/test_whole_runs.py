"""End-to-end tests that compare multi-job runs with DuckDB reference queries over the expected intermediate tables."""

import pyarrow.parquet as pq

from ratemill import schemas
from ratemill.jobs.cycle import fetch_to_marts
from ratemill.jobs.scorecard import warehouse_scorecard
from ratemill.statements import build_statement
from tests.support import assert_matches_reference, run_sql


def derive_data_folder(source_dir, target_dir, **overrides):
    """Copy the input tables to `target_dir`, replacing each table in `overrides` with the result of its SQL query."""
    for name in schemas.INPUTS:
        pq.write_table(
            run_sql(source_dir, overrides.get(name, f"FROM {name}")),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def test_two_cycles_each_load_only_fetched_responses(spark, folder, tmp_path):
    rate_ids_sql = f"SELECT response_id FROM ({build_statement('fx_source_fetch')}) WHERE outcome = 'ok'"
    indicator_ids_sql = (
        f"SELECT response_id FROM ({build_statement('indicator_paged_fetch')})"
    )
    fetched_dir = derive_data_folder(
        folder,
        tmp_path,
        fx_responses=f"FROM fx_responses WHERE response_id IN ({rate_ids_sql})",
        indicator_responses=f"FROM indicator_responses WHERE response_id IN ({indicator_ids_sql})",
    )
    assert_matches_reference(
        fetch_to_marts(spark, folder), fetched_dir, "facts_after_two_loads"
    )
