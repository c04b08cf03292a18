"""Test data builders and result assertions. All values and API responses are synthetic."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from ratemill import schemas, statements
from ratemill.codes import HOME_COUNTRIES, MAIN_INDICATORS
from ratemill.operators.frames import create_local_frame
from ratemill.warehouse import Warehouse

COUNTRY_ROWS = [(*country, "Home") for country in HOME_COUNTRIES]
GDP, UNEMPLOYMENT, INFLATION = MAIN_INDICATORS.values()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_local_frame(spark, rows, schemas.INPUTS[name])


def append_input_file(folder: Path | str, name: str, rows: Iterable[Sequence]) -> None:
    """Append one Parquet file to an input table."""
    columns = map(str.split, schemas.INPUTS[name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to a data folder and return its path. Unspecified tables are empty."""
    for name in schemas.INPUTS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def make_raw_rate(
    currency, day, rate, name="Egypt", timestamp="1", source="old"
) -> tuple:
    return (name, currency, None if rate is None else str(rate), timestamp, day, source)


def make_raw_indicator(
    country, indicator, year, value, retrieved_at="2025-01-01T00:00:00"
) -> tuple:
    return (
        country,
        "Somewhere",
        indicator,
        "Something",
        None if year is None else str(year),
        value,
        retrieved_at,
    )


def make_rate_response(
    response_id,
    run_date,
    content,
    fetched="2026-01-01T00:00",
    status=200,
    request=None,
    attempt=1,
) -> tuple:
    """Build a rate response row. `content` is either a dict of rates or the raw response body."""
    body = (
        json.dumps({"timestamp": response_id, "rates": content})
        if isinstance(content, dict)
        else content
    )
    error = "timed out" if status is None else None
    request_fields = (
        request or response_id,
        date.fromisoformat(run_date),
        ["EGP", None, "SAR"],
        attempt,
    )
    return (
        response_id,
        *request_fields,
        datetime.fromisoformat(fetched),
        status,
        error,
        body,
    )


def make_observation(year, value, country="EGY", indicator=GDP) -> dict:
    return {
        "indicator": {"id": indicator, "value": 'Output, "gross"'},
        "country": {"id": "XX", "value": "Egypt, Rep."},
        "countryiso3code": country,
        "date": str(year),
        "value": value,
    }


def make_indicator_response(
    response_id,
    content,
    fetched="2026-01-01T00:00",
    status=200,
    request=None,
    page=1,
    pages=1,
    series=("EGY", GDP),
) -> tuple:
    """Build an indicator response row. `content` is either a list of observations or the raw response body."""
    body = (
        json.dumps([{"page": page, "pages": pages}, content])
        if isinstance(content, list)
        else content
    )
    error = "timed out" if status is None else None
    return (
        response_id,
        request or response_id,
        *series,
        page,
        datetime.fromisoformat(fetched),
        status,
        error,
        body,
    )


def make_staged_file(
    file_id, target_table, records: str, staged_at="2026-01-01T00:00", name="load.csv"
) -> tuple:
    return (
        file_id,
        name,
        target_table,
        datetime.fromisoformat(staged_at),
        f"any header\n{records}",
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that a result has exactly the expected rows, in any order. Doubles use a relative tolerance of 1e-9."""
    actual = sorted(collect_rows(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables of a data folder."""
    with duckdb.connect() as connection:
        for name in schemas.INPUTS:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_query(folder: str, name: str) -> pa.Table:
    """Run one of the library's DuckDB reference queries by name."""
    return run_sql(folder, statements.build_statement(name))


def assert_matches_reference(
    result: DataFrame | pa.Table, folder: str, name: str
) -> None:
    """Assert that a result's column names, types and rows match the DuckDB reference query."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_reference_query(folder, name)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows(actual, collect_rows(expected))


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression on a `text` column built from `texts` and return the values in input order."""
    df = create_local_frame(spark, enumerate(texts), "place int, text string").select(
        "place", expression
    )
    return [value for _, value in sorted(collect_rows(df), key=lambda row: row[0])]


def list_data_files(path: str) -> set[Path]:
    """Recursively list the Parquet files under a local path."""
    return set(Path(path.removeprefix("file:")).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan. After `collect`, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def settings_changed(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_while_overwriting(
    monkeypatch: pytest.MonkeyPatch, table_name: str
) -> Iterator[None]:
    """Simulate a worst-case crash during a table's commit: old files are deleted and no new files exist yet."""
    original_overwrite = Warehouse._overwrite

    def failing_overwrite(
        df: DataFrame, partition_cols: Sequence[str], target: str, mode: str = "dynamic"
    ) -> None:
        files_before = list_data_files(target)
        original_overwrite(df, partition_cols, target, mode)
        if f"/{table_name}/" in f"{target}/":
            for path in list_data_files(target) - files_before:
                path.unlink()
            raise OSError("stopped in the middle of a commit")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="middle of a commit"
    ):
        patch.setattr(Warehouse, "_overwrite", staticmethod(failing_overwrite))
        yield
