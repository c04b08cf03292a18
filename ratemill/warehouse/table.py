"""The table definition class and its partition specs."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from ratemill.codes import FIRST_YEAR, LAST_YEAR

# Partition columns as (name, SQL expression) pairs. Every expression has low cardinality.
PartitionSpec = tuple[tuple[str, str], ...]

# A single partition, so that an overwrite is staged and moved into place only when complete.
SINGLE_PARTITION: PartitionSpec = (("part_edition", "'current'"),)

# One partition per load, so that each append is atomic.
BY_LOAD: PartitionSpec = (("part_load", "load_id"),)


def by_year(year_expr: str) -> PartitionSpec:
    """Partition by year, with an 'other' partition for null or out-of-range years."""
    return (
        (
            "part_year",
            f"IF({year_expr} BETWEEN {FIRST_YEAR} AND {LAST_YEAR}, string({year_expr}), 'other')",
        ),
    )


def by_month(date_expr: str) -> PartitionSpec:
    """Partition yyyy-MM-01 date strings by year and month, with an 'other' month for all remaining values."""
    year_expr = f"try_cast(left({date_expr}, 4) AS INT)"
    is_month_start = rf"{year_expr} BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND {date_expr} RLIKE r'\A....-(0[1-9]|1[0-2])-01\z'"
    return (
        *by_year(year_expr),
        ("part_month", f"IF({is_month_start}, substr({date_expr}, 6, 2), 'other')"),
    )


def by_day(timestamp_expr: str) -> PartitionSpec:
    """Partition by year as in `by_year`, then by month and day."""
    month_day_spec = (
        (f"part_{unit}", f"coalesce(string({unit}({timestamp_expr})), 'other')")
        for unit in ("month", "day")
    )
    return (*by_year(f"year({timestamp_expr})"), *month_day_spec)


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. Partition columns are derived from the data and hidden from readers.

    A table with `keys` is merge-on-read: changes are appended, so write cost depends only on the changed rows.
    For each key, readers see the row with the highest `precedence` values, and compaction drops the others.
    """

    layer: str
    name: str
    ddl: str
    layout: PartitionSpec = SINGLE_PARTITION
    keys: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def partition_columns(self) -> list[str]:
        return [name for name, _ in self.layout]

    @property
    def winner(self) -> str:
        """The SQL aggregate that selects each key's highest-precedence row as a struct named `winner`."""
        return f"max_by(struct({', '.join(self.schema.names)}), struct({', '.join(self.precedence)})) AS winner"
