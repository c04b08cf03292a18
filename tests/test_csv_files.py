"""Tests of CSV exports and folder loads. The corrupt files are synthetic."""

import csv
import gzip
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from ratemill import schemas
from ratemill.jobs.exports import export_indicators, export_rates
from ratemill.jobs.file_loads import REJECTED_FILES, load_folder
from ratemill.operators.frames import create_local_frame
from ratemill.sources.csv_files import read_csv
from ratemill.sources.load_folders import MANIFEST, MANIFEST_DDL, read_load_files
from ratemill.warehouse.tables import (
    FAILED_INDICATOR_RESPONSES,
    RAW_INDICATORS,
    RAW_RATES,
)
from tests.support import (
    assert_rows,
    make_indicator_response,
    make_observation,
    make_raw_rate,
    table,
)

FIELDS = st.none() | st.text(alphabet='aé ,"\\\r\n\t#\ufeff\x00😀', max_size=5)


@given(st.lists(st.tuples(*[FIELDS] * 6), min_size=40, max_size=40))
@example(
    [
        (None,) * 6,
        ("",) * 6,
        ("NaN", "N/A", "null", "\\N", '""', "\r\n"),
        ("#", " ", '"', '\\"', "\\", "\r"),
    ]
)
def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, tmp_path, rows):
    path = export_rates(table(spark, "exchange_rate_raw", rows), str(tmp_path))
    assert_rows(
        read_csv(spark, path, schemas.EXCHANGE_RATE_RAW),
        [[field or None for field in row] for row in rows],
    )

    actual = []
    for part_file in Path(path).glob("*.csv.gz"):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == RAW_RATES.schema.names
        actual += records
    assert sorted(actual) == sorted([field or "" for field in row] for row in rows)


@pytest.mark.parametrize("record", ["a,b,c,d,e", "a,b,c,d,e,f,g"])
def test_wrong_column_count_fails_even_when_selecting_one_column(
    spark, tmp_path, record
):
    (tmp_path / "load.csv").write_text(f"1,2,3,4,5,6\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), schemas.EXCHANGE_RATE_RAW).select(
            "country_name"
        ).collect()


def test_external_files_load_by_column_position(warehouse, tmp_path):
    (tmp_path / "load.csv").write_bytes(
        b'a,b,c,d,e,f\r\n"Egypt, Rep.",EGP,50.1,1,2026-04-01,file\r\n'
    )
    load_folder(warehouse, str(tmp_path), RAW_RATES.name)
    assert_rows(
        warehouse.read(RAW_RATES),
        [("Egypt, Rep.", "EGP", "50.1", "1", "2026-04-01", "file")],
    )


def test_file_with_duplicate_key_is_rejected_but_not_deleted(
    spark, warehouse, tmp_path
):
    rates_df = table(
        spark,
        "exchange_rate_raw",
        [make_raw_rate("EGP", "2026-04-01", rate) for rate in (1, 2)],
    )
    path = export_rates(rates_df.coalesce(1), str(tmp_path))
    load_folder(warehouse, path, RAW_RATES.name)
    assert_rows(warehouse.read(REJECTED_FILES).select("verdict"), [("duplicate_key",)])
    assert warehouse.read(RAW_RATES).isEmpty()
    assert read_csv(spark, path, schemas.EXCHANGE_RATE_RAW).count() == 2


def test_corrupt_files_are_fully_rejected_and_valid_files_load_once(
    warehouse, tmp_path
):
    # The corruption is synthetic.
    valid_csv = b'header\r\nEGY,"two\r\nlines",X,x,2020,1.5,now\r\n'
    suffixes = {
        "sound": b"",
        "cut": b'EGY,"Egy',
        "quoted": b'EGY,"a"b,X,x,2021,1,now',
        "nan": b"EGY,a,X,x,2021,NaN,now",
    }
    files = {
        name: gzip.compress(valid_csv + suffix) for name, suffix in suffixes.items()
    }
    for name, content in (
        files
        | {
            "truncated": files["sound"][:-9],
            "latin": gzip.compress(valid_csv + b"\xe9"),
        }
    ).items():
        (tmp_path / f"{name}.csv.gz").write_bytes(content)
    for _ in range(2):
        load_folder(warehouse, str(tmp_path), RAW_INDICATORS.name)
    assert_rows(
        warehouse.read(RAW_INDICATORS),
        [("EGY", "two\r\nlines", "X", "x", "2020", 1.5, "now")],
    )
    assert_rows(
        warehouse.published("marts", "fct_indicator"), [("EGY", "X", 2020, 1.5)]
    )
    files_by_verdict = {
        "malformed": ["cut", "quoted"],
        "bad_value": ["nan"],
        "unreadable": ["truncated", "latin"],
    }
    rejected = [
        (f"{name}.csv.gz", verdict)
        for verdict, names in files_by_verdict.items()
        for name in names
    ]
    assert_rows(warehouse.read(REJECTED_FILES).select("file_name", "verdict"), rejected)


def write_load_files(spark, folder, names, extra_entries=()):
    """Write gzipped test files that each contain their own name, plus a manifest listing them."""
    for name in names:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(gzip.compress(name.encode()))
    entries = [*(Path(name).name for name in names), *extra_entries]
    rows = [
        (name, file_id, "load.csv", RAW_RATES.name, datetime(2026, 1, 1))
        for file_id, name in enumerate(entries)
    ]
    create_local_frame(spark, rows, MANIFEST_DDL).write.parquet(str(folder / MANIFEST))


@pytest.mark.parametrize("target", [None, RAW_RATES.name])
def test_small_files_are_packed_into_few_tasks(spark, tmp_path, target):
    parallelism = spark.sparkContext.defaultParallelism
    names = [f"{index}.csv.gz" for index in range(200 * parallelism)]
    write_load_files(spark, tmp_path, names)
    tracker = spark.sparkContext.statusTracker()
    jobs_before = set(tracker.getJobIdsForGroup())
    assert_rows(
        read_load_files(spark, str(tmp_path), target).select("csv_text"),
        list(zip(names)),
    )
    stages = (
        stage
        for job in set(tracker.getJobIdsForGroup()) - jobs_before
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert max(
        stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage
    ) <= max(parallelism, 8)


def test_manifest_avoids_file_listing_and_ignores_paths_outside_folder(spark, tmp_path):
    (tmp_path / "outside.csv").write_text("outside")
    write_load_files(
        spark, tmp_path / "new files", ["a.csv.gz"], ["../outside.csv", None]
    )
    files_df = read_load_files(spark, str(tmp_path / "new files"))
    assert all(MANIFEST in path for path in files_df.inputFiles())
    assert_rows(files_df.select("csv_text"), [("a.csv.gz",)])


def test_manifest_resolves_files_in_subfolders(spark, tmp_path):
    names = ["a.csv.gz", "april/b.csv.gz"]
    write_load_files(spark, tmp_path, names, ["absent.csv"])
    assert_rows(
        read_load_files(spark, str(tmp_path)).select("csv_text"), list(zip(names))
    )


def test_export_overwrites_only_previous_export(spark, warehouse, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for year in (2020, 2021):
        responses_df = table(
            spark,
            "indicator_responses",
            [make_indicator_response(year, [make_observation(year, 0.1 + 0.2)])],
        )
        path = export_indicators(warehouse, responses_df, str(tmp_path))
    load_folder(warehouse, path, RAW_INDICATORS.name)
    assert warehouse.read(RAW_INDICATORS).select("year", "value").collect() == [
        ("2021", 0.1 + 0.2)
    ]
    assert (tmp_path / "notes.txt").exists()


def test_empty_export_writes_no_files_and_records_failed_response(
    spark, warehouse, tmp_path
):
    responses_df = table(
        spark,
        "indicator_responses",
        [make_indicator_response(1, [make_observation(2020, 1)], status=503)],
    )
    assert export_indicators(warehouse, responses_df, str(tmp_path)) is None
    assert not list(tmp_path.iterdir())
    assert_rows(
        warehouse.read(FAILED_INDICATOR_RESPONSES).select("response_id", "verdict"),
        [(1, "http_error")],
    )
