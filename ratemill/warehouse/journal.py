"""Per-table write-ahead journal that prevents data loss when an overwrite is interrupted.

Spark commits an overwrite by deleting the old directories and then moving the new ones in, so the new rows are first
written to a staging copy and recorded here. Until the journal is cleared, readers load the affected partitions from
that copy, and the next writer starts by replaying the overwrite from it.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from ratemill import folders


@dataclass(frozen=True)
class PendingOverwrite:
    """A pending overwrite from the staging directory `copy` into `target`, which is partitioned by `levels`.

    The rows have the columns in `ddl` plus the partition columns, and belong to the partitions in `written`. They
    replace the partitions in `replaced`, or the whole target if that is None. If `copy` is None, this is the
    table's initial write, and the table is treated as empty until it completes.
    """

    target: str
    ddl: str
    levels: list[str]
    copy: str | None
    written: list[str]
    replaced: list[str] | None


@dataclass(frozen=True)
class Journal:
    """The write-ahead journal for one table. Overwrites recorded together are applied atomically."""

    spark: SparkSession
    path: str

    def unfinished(self) -> list[PendingOverwrite]:
        """Return the pending overwrites. A truncated journal was never applied, so it is treated as empty."""
        try:
            return [
                PendingOverwrite(**fields)
                for fields in json.loads(folders.read_text(self.spark, self.path))
            ]
        except json.JSONDecodeError:
            return []

    def note(self, overwrites: list[PendingOverwrite]) -> None:
        folders.write_text(
            self.spark,
            self.path,
            json.dumps([asdict(overwrite) for overwrite in overwrites]),
        )

    def clear(self) -> None:
        self.note([])
