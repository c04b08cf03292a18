"""Declarative data-quality checks and the functions that run them on any model.

Null values pass every check except `NotNull`. String comparisons are exact and bounds are inclusive.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from ratemill.operators.frames import estimate_input_bytes
from ratemill.operators.joins import lookup_join
from ratemill.operators.merge import all_not_null

CodeLists = Mapping[str, DataFrame]
# Joins in model columns derived from the `ListedIn` columns. Deferring the join lets it run on far fewer rows.
Derive = Callable[[DataFrame], DataFrame] | None

# Spark's default auto-broadcast threshold. Code lists up to this size are joined without a shuffle.
BROADCAST_LIST_BYTES = 10 << 20

# Regex pattern for each supported date format.
DATE_FORMAT_PATTERNS = {
    "%Y-%m-%d": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "%Y/%m/%d": "[0-9]{4}/[0-9]{2}/[0-9]{2}",
    "%Y-%m-%d %H:%M:%S": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


@dataclass(frozen=True)
class NotNull:
    """Check that the value is not null."""

    column: str
    name: ClassVar[str] = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that the value is in a fixed set of accepted values."""

    column: str
    values: tuple
    name: ClassVar[str] = "accepted_values"

    def fails(self) -> Column:
        return col(self.column).isNotNull() & ~col(self.column).isin(list(self.values))


@dataclass(frozen=True)
class ListedIn:
    """Check referential integrity against a column of a code list, which may be of any size."""

    column: str
    code_list: str
    list_column: str
    name: ClassVar[str] = "accepted_values"

    @property
    def marker(self) -> str:
        return f"_{self.column}_in_{self.code_list}_{self.list_column}"

    def look_up(self, rows: DataFrame, code_lists: CodeLists) -> DataFrame:
        valid_codes = (
            code_lists[self.code_list]
            .select(col(self.list_column).alias(self.marker))
            .distinct()
        )
        return lookup_join(
            rows, valid_codes, col(self.column) == col(self.marker), "left"
        )

    def fails(self) -> Column:
        return col(self.column).isNotNull() & col(self.marker).isNull()


@dataclass(frozen=True)
class Between:
    """Check that the value is within the given bounds. At least one bound is required."""

    column: str
    low: float | None = None
    high: float | None = None
    name: ClassVar[str] = "between"

    def __post_init__(self):
        if self.low is None and self.high is None:
            raise ValueError(
                f"The range check on {self.column} needs at least one bound."
            )

    def fails(self) -> Column:
        return (col(self.column) < lit(self.low)) | (col(self.column) > lit(self.high))


@dataclass(frozen=True)
class MatchesDateFormat:
    """Check that the entire string matches a date format. Does not check that it is a valid calendar date."""

    column: str
    date_format: str
    name: ClassVar[str] = "date_shape"

    def __post_init__(self):
        if self.date_format not in DATE_FORMAT_PATTERNS:
            raise ValueError(
                f"Date format {self.date_format!r} is not one of {list(DATE_FORMAT_PATTERNS)}."
            )

    def fails(self) -> Column:
        return (
            ~col(self.column)
            .cast("string")
            .rlike(rf"\A{DATE_FORMAT_PATTERNS[self.date_format]}\z")
        )


@dataclass(frozen=True)
class Unique:
    """Check that keys without nulls are unique. All but one row per key fail; `column` is only a label."""

    column: str
    key: tuple[str, ...]
    name: ClassVar[str] = "unique"


RowCheck = NotNull | AcceptedValues | ListedIn | Between | MatchesDateFormat
Check = RowCheck | Unique


def _check_label(check: Check, *extra_fields: Column) -> Column:
    return struct(
        lit(check.column).alias("column_name"),
        lit(check.name).alias("check_name"),
        *extra_fields,
    )


def _join_code_lists(
    rows: DataFrame, checks: Sequence[Check], derive: Derive, code_lists: CodeLists
) -> DataFrame:
    rows = derive(rows) if derive else rows
    for check in checks:
        if isinstance(check, ListedIn):
            rows = check.look_up(rows, code_lists)
    return rows


def _join_code_lists_once(
    rows: DataFrame, checks: Sequence[Check], derive: Derive, code_lists: CodeLists
) -> DataFrame:
    """Look up distinct code combinations and join them back, so the input is shuffled once rather than per list."""
    checked_cols = {check.column for check in checks if isinstance(check, ListedIn)}
    code_cols = [column for column in rows.columns if column in checked_cols]
    lookup_df = _join_code_lists(
        rows.select(*code_cols).distinct(), checks, derive, code_lists
    )
    join_key = struct(*code_cols).alias("_codes")
    return lookup_join(
        rows.select("*", join_key),
        lookup_df.select("*", join_key).drop(*code_cols),
        "_codes",
    )


def with_failed_checks(
    rows: DataFrame,
    checks: Sequence[RowCheck],
    derive: Derive = None,
    **code_lists: DataFrame,
) -> DataFrame:
    """Add `failed_checks`: the column and name of every check that the row fails, or null if none."""
    can_broadcast = all(
        estimate_input_bytes(code_list) <= BROADCAST_LIST_BYTES
        for code_list in code_lists.values()
    )
    join_fn = _join_code_lists if can_broadcast else _join_code_lists_once
    output_cols = derive(rows).columns if derive else rows.columns
    fails_any = reduce(operator.or_, (check.fails() for check in checks))
    failure_labels = concat(
        *(
            when(check.fails(), array(_check_label(check))).otherwise(array())
            for check in checks
        )
    )
    return join_fn(rows, checks, derive, code_lists).select(
        *output_cols, when(fails_any, failure_labels).alias("failed_checks")
    )


def violations(
    rows: DataFrame,
    checks: Sequence[RowCheck],
    derive: Derive = None,
    **code_lists: DataFrame,
) -> DataFrame:
    """Return one row per input row and failed check, with `column_name` and `check_name` as the first columns."""
    flagged_df = with_failed_checks(rows, checks, derive, **code_lists)
    return flagged_df.select(inline("failed_checks"), "*").drop("failed_checks")


def check_report(
    rows: DataFrame,
    checks: Sequence[Check],
    derive: Derive = None,
    **code_lists: DataFrame,
) -> DataFrame:
    """Compute the `failing_rows` count and `status` of each check in a single scan of the model.

    Rows are pre-aggregated by the columns used in lookups and uniqueness checks, so the code list
    joins process each combination once and avoid key skew.
    """
    group_cols = {
        column for check in checks if isinstance(check, Unique) for column in check.key
    }
    group_cols |= {check.column for check in checks if isinstance(check, ListedIn)}
    count_exprs = [count("*").alias("_rows")]
    total_exprs = []
    for index, check in enumerate(checks):
        if isinstance(check, Unique):
            failure_count = F.sum(
                when(all_not_null(check.key), col("_rows"))
            ) - count_distinct(*check.key)
        elif check.column in group_cols:
            failure_count = F.sum(when(check.fails(), col("_rows")))
        else:
            count_exprs.append(count_if(check.fails()).alias(f"_failing_{index}"))
            failure_count = F.sum(f"_failing_{index}")
        total_exprs.append(
            _check_label(check, zeroifnull(failure_count).alias("failing_rows"))
        )

    group_counts = rows.groupBy(
        *(column for column in rows.columns if column in group_cols)
    ).agg(*count_exprs)
    group_counts = _join_code_lists(group_counts, checks, derive, code_lists)
    report = group_counts.agg(array(*total_exprs).alias("totals")).select(
        inline("totals")
    )
    return report.withColumn(
        "status", when(col("failing_rows") == 0, "pass").otherwise("fail")
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in the report passed."""
    return report.filter(col("status") != "pass").isEmpty()
