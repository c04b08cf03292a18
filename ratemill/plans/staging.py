"""Staging models: the raw tables with typed columns. No rows are dropped; unparseable strings become null.

Each model is defined by one list of SQL expressions, shared by its DataFrame and its catalog view.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ratemill.codes import SHORT_COUNTRY_NAMES
from ratemill.functions import parsing

_RATE_COLUMNS = {
    "country_name": "country_name",
    "country_currency_code": "country_currency_code",
    "exchange_rate": parsing.parse_rate("usd_exchange_rate"),
    "date": "date",
    "year": f"year({parsing.parse_date('date')})",
    "month": f"month({parsing.parse_date('date')})",
    "day": f"day({parsing.parse_date('date')})",
}

_INDICATOR_COLUMNS = {
    "country_code": "country_code",
    "country_name": parsing.shorten_name("country_name", SHORT_COUNTRY_NAMES),
    "indicator_code": "indicator_code",
    "indicator_name": "indicator_name",
    "year": parsing.year("year"),
    "indicator_value": "CAST(value AS DOUBLE)",
}


def _select_list(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def parse_raw_rates(
    raw_rates: DataFrame, precision: int = 8, scale: int = 3
) -> DataFrame:
    """Parse raw rates without adding the country code, for jobs that can aggregate before the lookup join."""
    rate_override = {
        "exchange_rate": parsing.parse_rate("usd_exchange_rate", precision, scale)
    }
    return raw_rates.selectExpr(*_select_list(_RATE_COLUMNS | rate_override))


def with_country_code(
    rows: DataFrame, countries: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up `country_code` by currency and add it as the first column.

    There is no broadcast hint because the code list can grow. Spark broadcasts it while it is under the
    auto-broadcast threshold, and otherwise uses a shuffle join that splits skewed currency partitions.
    """
    country_lookup = countries.select(
        "country_code", col("currency_code").alias("country_currency_code")
    )
    return rows.join(country_lookup, "country_currency_code", how).select(
        "country_code", *rows.columns
    )


def stage_rates(
    raw_rates: DataFrame, countries: DataFrame, precision: int = 8, scale: int = 3
) -> DataFrame:
    """Stage raw rates with a country code, decimal rate and date parts. The marts use the default precision and scale."""
    return with_country_code(parse_raw_rates(raw_rates, precision, scale), countries)


def stage_rates_sql(raw_table: str, countries_table: str) -> str:
    """Return the SQL equivalent of `stage_rates` over two catalog tables."""
    typed_query = f"SELECT {', '.join(_select_list(_RATE_COLUMNS))} FROM {raw_table}"
    return (
        f"SELECT listed.country_code, typed.* FROM ({typed_query}) AS typed "
        f"LEFT JOIN {countries_table} AS listed ON typed.country_currency_code = listed.currency_code"
    )


def stage_indicators(raw_indicators: DataFrame) -> DataFrame:
    """Stage raw indicators with a normalised country name and a typed year and value."""
    return raw_indicators.selectExpr(*_select_list(_INDICATOR_COLUMNS))


def stage_indicators_sql(raw_table: str) -> str:
    """Return the SQL equivalent of `stage_indicators` over a catalog table."""
    return f"SELECT {', '.join(_select_list(_INDICATOR_COLUMNS))} FROM {raw_table}"


def _count_unparseable(raw_df: DataFrame, parse_exprs: Mapping[str, str]) -> DataFrame:
    unparseable_df = raw_df.selectExpr(
        *(
            f"IF({parse_expr} IS NULL, {column}, NULL) AS {column}"
            for column, parse_expr in parse_exprs.items()
        )
    )
    unpivoted_df = unparseable_df.unpivot(
        [], list(parse_exprs), "column_name", "text"
    ).filter(col("text").isNotNull())
    return unpivoted_df.groupBy("column_name", "text").agg(
        count("*").alias("row_count")
    )


def find_unparseable_rates(raw_rates: DataFrame) -> DataFrame:
    """Return the non-null rate and date strings that staging parses to null, with their row counts."""
    return _count_unparseable(
        raw_rates,
        {
            "usd_exchange_rate": parsing.parse_rate("usd_exchange_rate"),
            "date": parsing.parse_date("date"),
        },
    )


def find_unparseable_indicators(raw_indicators: DataFrame) -> DataFrame:
    """Return the non-null year strings that staging parses to null, with their row counts."""
    return _count_unparseable(raw_indicators, {"year": parsing.year("year")})
