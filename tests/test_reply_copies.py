"""Test that every deduplication strategy reduces duplicate responses to a single row."""

from collections import Counter

import pytest

from ratemill.scratch import Scratch
from ratemill.sources.inputs import Inputs
from ratemill.sources.replies import deduplicate_stored_replies

SCHEMA = "response_id long, body string"
RESPONSES_WITH_DUPLICATES = [
    (1, "a"),
    (2, "b"),
    (2, "b"),
    (3, None),
    (3, None),
    (4, None),
    (None, "c"),
    (None, "c"),
    *[(5, "d")] * 50,
]
DEDUP_SCENARIOS = {
    "small batch": {},
    "few repeated ids": {"shuffled_bytes": 0},
    "too many repeated ids": {"shuffled_bytes": 0, "broadcast_ids": 3},
}


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.mark.parametrize("plan", DEDUP_SCENARIOS)
@pytest.mark.parametrize(
    "rows",
    [RESPONSES_WITH_DUPLICATES, RESPONSES_WITH_DUPLICATES[:2], []],
    ids=["copies", "no copies", "empty"],
)
def test_deduplication_keeps_one_row_per_response(spark, scratch, rows, plan):
    responses_df = scratch.keep(spark.createDataFrame(rows, SCHEMA))
    deduplicated_df = deduplicate_stored_replies(
        responses_df, scratch, **DEDUP_SCENARIOS[plan]
    )
    assert deduplicated_df.columns == responses_df.columns
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(set(rows))


@pytest.mark.parametrize(("broadcast_ids", "joins"), [(4, 2), (3, 0)])
def test_duplicate_ids_are_broadcast_only_within_threshold(
    spark, scratch, capsys, broadcast_ids, joins
):
    responses_df = scratch.keep(
        spark.createDataFrame(RESPONSES_WITH_DUPLICATES, SCHEMA)
    )
    deduplicate_stored_replies(
        responses_df, scratch, shuffled_bytes=0, broadcast_ids=broadcast_ids
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == joins
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("table", ["fx_responses", "indicator_responses"])
def test_removes_only_duplicates_from_input_tables(spark, scratch, folder, table):
    responses_df = Inputs(spark, folder).read(table)
    deduplicated_df = deduplicate_stored_replies(
        responses_df, scratch, shuffled_bytes=0
    )
    assert sorted(map(repr, deduplicated_df.collect())) == sorted(
        set(map(repr, responses_df.collect()))
    )
