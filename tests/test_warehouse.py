from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from ratemill import folders
from ratemill.jobs.rate_refresh import upsert_rates
from ratemill.operators.frames import create_local_frame
from ratemill.scratch import Scratch, get_checkpoint_dir
from ratemill.warehouse import Table, Warehouse, store
from ratemill.warehouse.table import BY_LOAD, SINGLE_PARTITION, by_year
from ratemill.warehouse.tables import RAW_RATES
from tests.support import (
    assert_rows,
    list_data_files,
    make_raw_rate,
    stopped_while_overwriting,
    table,
)

STORED_RATES = [
    make_raw_rate("EGP", "2026-03-01", 49.0),
    make_raw_rate("EGP", "2026-04-01", 50.0),
    make_raw_rate("EGP", "2026-04-15", 50.5),
    make_raw_rate("QAR", "2026-04-01", 3.64, "Qatar"),
    make_raw_rate("KWD", "2026-04-01", 0.31, "Kuwait"),
    make_raw_rate("EGP", None, 1.0),
]


def make_years_df(spark, *years):
    return create_local_frame(spark, [(year,) for year in years], "year int")


@pytest.mark.parametrize("small_write_bytes", [store.SMALL_WRITE_BYTES, 0])
def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch, small_write_bytes
):
    monkeypatch.setattr(store, "SMALL_WRITE_BYTES", small_write_bytes)
    warehouse.replace(RAW_RATES, table(spark, "exchange_rate_raw", STORED_RATES))
    files_before = list_data_files(warehouse.path(RAW_RATES))
    batch = [
        make_raw_rate("EGP", "2026-04-01", 51.0, "Renamed", "2", "new"),
        make_raw_rate("QAR", "2026-04-01", None, "Qatar", "2", "new"),
        make_raw_rate("EGP", "2026-05-01", 52.0, "Egypt", "2", "new"),
    ]
    expected = [
        STORED_RATES[0],
        STORED_RATES[2],
        *STORED_RATES[4:],
        ("Egypt", *batch[0][1:]),
        *batch[1:],
    ]
    for rows in (batch, batch, []):
        upsert_rates(warehouse, table(spark, "exchange_rate_raw", rows))
        assert_rows(warehouse.read(RAW_RATES), expected)
    assert [
        path.parent.name
        for path in files_before - list_data_files(warehouse.path(RAW_RATES))
    ] == ["part_month=04"]
    assert_rows(warehouse.published("raw", "exchange_rate_raw"), expected)


@pytest.mark.parametrize("layout", [SINGLE_PARTITION, by_year("year")])
def test_replace_leaves_no_stale_rows(spark, warehouse, layout):
    target = Table("marts", "years", "year int", layout)
    for years in [(2020, 2021, None, 99), (2021,), (), (2020,)]:
        warehouse.replace(target, make_years_df(spark, *years))
        assert_rows(warehouse.published("marts", "years"), [(year,) for year in years])


def test_replace_overwrites_only_specified_partitions(spark, warehouse):
    target = Table("marts", "years", "year int", by_year("year"))
    warehouse.replace(target, make_years_df(spark, 2019, 2020, 2021))
    warehouse.replace(target, make_years_df(spark, 2021, 2021), ["2020", "2021"])
    assert_rows(warehouse.read(target), [(2019,), (2021,), (2021,)])


def test_failed_write_leaves_table_readable(spark, warehouse):
    target = Table("marts", "years", "year int")
    warehouse.replace(target, make_years_df(spark, 2020))
    failing_df = spark.range(100).select(
        when(col("id") < 99, 1).otherwise(raise_error("lost")).alias("year")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(target, failing_df)
    assert_rows(warehouse.read(target), [(2020,)])


def test_append_with_same_load_id_overwrites_previous_load(spark, warehouse):
    target = Table("raw", "years", "year int", BY_LOAD)
    for year, load_id in [
        (1, None),
        (1, None),
        (2, "run:1/a"),
        (3, "run:1/a"),
        (4, "run:1 a"),
    ]:
        warehouse.append(target, make_years_df(spark, year), load_id)
    assert_rows(warehouse.read(target), [(1,), (1,), (3,), (4,)])


@pytest.mark.parametrize("layout", [SINGLE_PARTITION, by_year("year")])
def test_interrupted_commit_causes_no_data_loss(spark, warehouse, monkeypatch, layout):
    target = Table("marts", "years", "year int, name string", layout)
    existing_rows = [(2020, "a"), (2021, "b")]
    batch_df = create_local_frame(spark, [(2021, "c")], target.ddl)
    warehouse.replace(target, create_local_frame(spark, existing_rows, target.ddl))
    with stopped_while_overwriting(monkeypatch, "years"):
        warehouse.upsert(target, batch_df, batch_df.columns)
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix)
    assert_rows(reopened.read(target), [*existing_rows, (2021, "c")])
    reopened.upsert(target, batch_df, batch_df.columns)
    assert_rows(reopened.published("marts", "years"), [*existing_rows, (2021, "c")])


def test_interrupted_initial_write_is_not_visible(spark, warehouse, monkeypatch):
    target = Table("marts", "years", "year int", by_year("year"))
    with stopped_while_overwriting(monkeypatch, "years"):
        warehouse.replace(target, make_years_df(spark, 2020, 2021))
    assert not warehouse.partitions(target) and warehouse.read(target).isEmpty()
    warehouse.replace(target, make_years_df(spark, 2022))
    assert warehouse.partitions(target) == {"2022"}


def test_compaction_preserves_rows_and_load_ids_after_crash_and_skips_full_generations(
    spark, warehouse, monkeypatch
):
    target = Table("raw", "years", "year int", BY_LOAD)
    initial_rows = [(1, "a"), (1, "a"), (None, "b"), (3, "c")]
    warehouse.append_loads(
        target, create_local_frame(spark, initial_rows, "year int, load_id string")
    )
    with stopped_while_overwriting(monkeypatch, "years"):
        warehouse.compact(target)
    assert_rows(warehouse.read_loads(target), initial_rows)
    warehouse.append(target, make_years_df(spark, 9), "a")
    warehouse.append_loads(
        target,
        create_local_frame(spark, [(9, "b"), (4, "d")], "year int, load_id string"),
    )
    warehouse.compact(target, generation_bytes=1)
    full_generation_files = list_data_files(warehouse.path(target))
    warehouse.append(target, make_years_df(spark, 5), "e")
    warehouse.compact(target)
    files = list_data_files(warehouse.path(target))
    assert full_generation_files < files and len({path.parent for path in files}) == 2
    assert_rows(warehouse.read_loads(target), [*initial_rows, (4, "d"), (5, "e")])
    assert_rows(warehouse.read(target, ["c", "e"]), [(3,), (5,)])
    assert warehouse.published("raw", "years").count() == 6


def test_keyed_table_merges_on_read_without_rewriting_files(spark, warehouse):
    target = Table(
        "marts",
        "versions",
        "id bigint, version int",
        BY_LOAD,
        keys=("id",),
        precedence=("version",),
    )
    warehouse.append(target, spark.range(1000).withColumn("version", lit(1)))
    files_before = list_data_files(warehouse.path(target))
    for version in (2, 0):
        warehouse.append(target, spark.range(30).withColumn("version", lit(version)))
    assert files_before < list_data_files(warehouse.path(target))
    expected = [(key, 2 if key < 30 else 1) for key in range(1000)]
    assert_rows(warehouse.published("marts", "versions"), expected)
    warehouse.compact(target)
    assert_rows(warehouse.read_loads(target).drop("load_id"), expected)


def test_linked_table_is_read_only(spark, warehouse, tmp_path):
    target = Table("raw", "years", "year int")
    make_years_df(spark, 2020).write.parquet(str(tmp_path / "input"))
    warehouse.link(target, str(tmp_path / "input"))
    for write_op in (
        lambda: warehouse.replace(target, make_years_df(spark)),
        lambda: warehouse.truncate(target),
    ):
        with pytest.raises(ValueError, match="read-only"):
            write_op()
    assert_rows(warehouse.read(target), [(2020,)])


def test_two_warehouses_cannot_share_a_database(spark, tmp_path):
    for _ in range(2):
        Warehouse(spark, str(tmp_path / "one team's data"), "shared_").create_layer(
            "raw"
        )
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path / "other"), "shared_").create_layer("raw")


def test_scratch_dir_is_created_under_checkpoint_dir_and_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        assert_rows(scratch.keep(make_years_df(spark, 2020)), [(2020,)])
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not folders.exists(spark, scratch.path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
