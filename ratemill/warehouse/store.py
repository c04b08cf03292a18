"""A directory of Parquet tables, registered in the session catalog with one database per layer."""

import atexit
import re
import uuid
from collections.abc import Collection, Sequence
from contextlib import suppress
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat_ws, expr, lit

from ratemill import folders
from ratemill.operators.frames import estimate_input_bytes, create_local_frame
from ratemill.operators.joins import lookup_join
from ratemill.operators.merge import merge
from ratemill.scratch import Scratch, cached
from ratemill.sources.inputs import stream_files
from ratemill.warehouse.journal import Journal, PendingOverwrite
from ratemill.warehouse.table import BY_LOAD, SINGLE_PARTITION, Table

SMALL_WRITE_BYTES = 32 << 20
# A compacted generation of loads that has reached this size is never rewritten.
GENERATION_BYTES = 4 << 30
# Read up to this many partitions directly by path, which avoids listing the rest of the table.
MAX_NAMED_PARTITIONS = 32

_COMPACTED = "~compacted"


def format_load_id(load_id: str) -> str:
    """Escape special characters in a load ID so it can be stored as a partition value."""
    return re.sub(r"[^A-Za-z0-9_.-]", lambda match: f"~{ord(match[0]):x}~", load_id)


def _partition_path(partition_cols: Sequence[str], partition: str) -> str:
    return "/".join(
        f"{name}={value}" for name, value in zip(partition_cols, partition.split("/"))
    )


def _partition_key(partition_cols: Sequence[str]) -> Column:
    return concat_ws("/", *partition_cols)


class Warehouse:
    """Reads and writes tables stored in `layer/table` directories under `root`.

    Every write is a Spark overwrite, which moves new files into place only after the job succeeds.
    A write-ahead `Journal` protects against a crash during those moves, so `read` sees the table either
    before or after a write. Concurrent writes to the same table are not supported.

    Append-only tables write one partition per load under the latest `generation` directory.

    Each layer maps to a catalog database of the same name. Set `prefix` to let several warehouses
    share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                "A prefix may hold only lower-case letters, digits and underscores."
            )
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.prefix = prefix
        self._databases: set[str] = set()
        self._linked: dict[Table, str] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        scratch = Scratch(spark)
        warehouse = cls(spark, scratch.path, prefix=f"tmp_{scratch.name}_")
        atexit.register(warehouse._drop_databases)
        return warehouse

    def _drop_databases(self) -> None:
        """Drop a temporary warehouse's databases from the catalog, unless Spark has already stopped."""
        with suppress(PySparkException, Py4JError, OSError):
            for database in self._databases:
                SparkSession.active().sql(f"DROP DATABASE IF EXISTS {database} CASCADE")

    def path(self, table: Table) -> str:
        """Return the table's storage location."""
        return self._linked.get(table, f"{self.root}/{table.layer}/{table.name}")

    def create_layer(self, layer: str) -> str:
        """Create the layer's database if it does not exist, and return its name."""
        database = self.prefix + layer
        location = f"{self.root}/{layer}"
        if database not in self._databases:
            escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{escaped_location}'"
            )
            catalog_location = self.spark.catalog.getDatabase(database).locationUri
            if location not in (catalog_location, unquote(catalog_location)):
                raise ValueError(
                    f"Database {database} belongs to {catalog_location}; give this warehouse a prefix."
                )
            self._databases.add(database)
        return database

    def register(self, table: Table) -> str:
        """Register or refresh a table in the catalog, and return its qualified name."""
        catalog = self.spark.catalog
        name = f"{self.create_layer(table.layer)}.{table.name}"
        base_table = f"{name}_changes" if table.keys else name
        if catalog.tableExists(base_table):
            catalog.refreshTable(base_table)
        else:
            if table not in self._linked:
                folders.create(self.spark, self.path(table))
            catalog.createTable(
                base_table,
                self.path(table),
                "parquet",
                table.schema,
                recursiveFileLookup="true",
            )
        if table.keys and not catalog.tableExists(name):
            dedup_query = f"SELECT {table.winner} FROM {base_table} GROUP BY {', '.join(table.keys)}"
            self.publish_view(
                table.layer, table.name, f"SELECT winner.* FROM ({dedup_query})"
            )
        return name

    def link(self, table: Table, path: str) -> None:
        """Point a table at a read-only external location without copying the data."""
        self._linked[table] = folders.qualify_path(self.spark, path)

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a view, which reflects later changes to its source tables."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.create_layer(layer)}.{name} AS {query}"
        )

    def published(self, layer: str, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(f"{self.prefix}{layer}.{name}")

    def is_view(self, layer: str, name: str) -> bool:
        """Return whether a relation is registered in the catalog as a view."""
        return (
            self.spark.catalog.getTable(f"{self.prefix}{layer}.{name}").tableType
            == "VIEW"
        )

    def partitions(self, table: Table) -> set[str]:
        """Return the table's existing partitions, each as its partition values joined with slashes."""
        partition_cols = table.partition_columns
        pending = self._unfinished(table)
        if pending and not pending.copy:
            return set()
        parent = (
            f"{self.path(table)}/generation=*"
            if table.layout == BY_LOAD
            else self.path(table)
        )
        paths = folders.glob_paths(
            self.spark, "/".join([parent, *(f"{name}=*" for name in partition_cols)])
        )
        existing = {
            "/".join(
                part.partition("=")[2]
                for part in path.split("/")[-len(partition_cols) :]
            )
            for path in paths
        }
        return existing.union(pending.written if pending else ())

    def partitions_of(self, table: Table, df: DataFrame) -> set[str]:
        """Return the distinct partitions of the rows in `df`. The table's partition spec bounds the result size."""
        partition = concat_ws(
            "/", *(expr(expression) for _, expression in table.layout)
        )
        return set(df.agg(collect_set(partition)).first()[0])

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions or loads. A table that was never written reads as empty."""
        if table in self._linked:
            return self.spark.read.schema(table.ddl).parquet(
                self.path(table), recursiveFileLookup=True
            )
        if table.layout != BY_LOAD:
            return self._stored(
                table, table.ddl, table.partition_columns, partitions
            ).drop(*table.partition_columns)
        df = self.read_loads(table, partitions).drop("load_id")
        return (
            df.groupBy(*table.keys).agg(expr(table.winner)).select("winner.*")
            if table.keys
            else df
        )

    def read_loads(
        self, table: Table, load_ids: Collection[str] | None = None
    ) -> DataFrame:
        """Read an append-only table, or only the given loads, with a `load_id` column in `format_load_id` form."""
        partition_cols = ["generation", "part_load"]
        df = self._stored(table, f"{table.ddl}, load_id string", partition_cols)
        df = df.withColumn("load_id", coalesce("load_id", "part_load"))
        if load_ids is not None:
            df = df.filter(
                col("part_load").isin(_COMPACTED, *load_ids)
                & col("load_id").isin(list(load_ids))
            )
        return df.drop(*partition_cols)

    def stream(self, table: Table) -> DataFrame:
        """Stream a table's files. Rows are re-emitted when their partition is rewritten or their load is compacted."""
        return stream_files(
            self.spark, f"{self.path(table)}/*=*", table.ddl, rewritten=True
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        receipt: tuple[Table, DataFrame] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, which must cover every row in `df`.

        `receipt` is an append-only audit table and the rows to append to it atomically with the overwrite.
        Call `recover` on the overwritten table before relying on those audit rows.
        """
        if table.layout == BY_LOAD:
            raise ValueError(f"{table.name} can only be appended to.")
        self.recover(table)
        existing = self.partitions(table)
        df = self._with_partitions(table, df)
        partition_cols = table.partition_columns
        target = self.path(table)
        if existing or receipt:
            with Scratch(self.spark, self._pending, lasting=True) as staging:
                replaced = (
                    existing if partitions is None else existing & set(partitions)
                )
                overwrites = [
                    self._copied(
                        df, table.ddl, partition_cols, target, replaced, staging
                    )
                ]
                if receipt:
                    audit_table, audit_df = receipt
                    audit_df = self._with_partitions(
                        audit_table, audit_df.withColumn("load_id", lit(staging.name))
                    )
                    audit_path = self._newest(audit_table)
                    overwrites.append(
                        self._copied(
                            audit_df,
                            audit_table.ddl,
                            ["part_load"],
                            audit_path,
                            (),
                            staging,
                        )
                    )
                self._commit(table, overwrites)
        elif table.layout == SINGLE_PARTITION:
            self._overwrite(df, partition_cols, target)
        else:
            self._journal(table).note(
                [PendingOverwrite(target, table.ddl, partition_cols, None, [], None)]
            )
            self._overwrite(self._clustered(df, partition_cols), partition_cols, target)
            self._journal(table).clear()
        self.register(table)

    def truncate(self, table: Table) -> None:
        """Remove all rows and partitions from a table."""
        self.recover(table)
        self._commit(
            table,
            [
                PendingOverwrite(
                    self.path(table), table.ddl, table.partition_columns, None, [], None
                )
            ],
        )
        self.register(table)

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> str:
        """Atomically append `df` as one load, and return its ID in `format_load_id` form.

        Reusing a `load_id` overwrites that load, or has no effect once the load has been compacted.
        """
        self._require_loads(table)
        self.recover(table)
        formatted_id = format_load_id(load_id or uuid.uuid4().hex)
        target = self._newest(table)
        df = self._with_partitions(table, df.withColumn("load_id", lit(formatted_id)))
        if load_id and folders.exists(self.spark, f"{target}/part_load={formatted_id}"):
            with Scratch(self.spark, self._pending, lasting=True) as staging:
                self._commit(
                    table,
                    [
                        self._copied(
                            df,
                            table.ddl,
                            ["part_load"],
                            target,
                            [formatted_id],
                            staging,
                        )
                    ],
                )
        elif not load_id or table.keys or not self._is_compacted(table, formatted_id):
            self._overwrite(df, ["part_load"], target)
        self.register(table)
        return formatted_id

    def append_loads(self, table: Table, df: DataFrame) -> None:
        """Append multiple loads in one pass, skipping existing ones. `load_id` must be in `format_load_id` form."""
        self._require_loads(table)
        self.recover(table)
        new_df = lookup_join(
            df,
            self.read_loads(table).select("load_id").distinct(),
            "load_id",
            "left_anti",
        )
        new_df = self._clustered(self._with_partitions(table, new_df), ["part_load"])
        self._overwrite(new_df, ["part_load"], self._newest(table))
        self.register(table)

    def append_new(self, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        self.append(table, df.join(self.read(table), list(keys), "left_anti"))

    def upsert(
        self,
        table: Table,
        batch_df: DataFrame,
        keys: Sequence[str],
        update_cols: Sequence[str] | None = None,
        nulls_match: bool = False,
        inserted: DataFrame | None = None,
    ) -> set[str]:
        """Upsert a batch with one row per key; see `merge`. The keys must determine the partition.

        Read and rewrite only the partitions affected by the batch, and return those partitions.
        """
        with cached(batch_df):
            partitions = self.partitions_of(table, batch_df)
            if partitions:
                merged_df = merge(
                    self.read(table, partitions),
                    batch_df,
                    keys,
                    update_cols,
                    nulls_match,
                    inserted,
                )
                self.replace(table, merged_df, partitions)
        return partitions

    def compact(self, table: Table, generation_bytes: int = GENERATION_BYTES) -> None:
        """Compact the latest generation of an append-only table into one partition of large files.

        Each row keeps its load ID. If the result is large enough, later loads start a new generation, so a
        compaction rewrites at most `generation_bytes` plus the loads appended since the previous compaction.
        """
        self._require_loads(table)
        self.recover(table)
        if self.partitions(table) <= {_COMPACTED}:
            return
        target = self._newest(table)
        ddl = f"{table.ddl}, load_id string"
        df = self._scan(ddl, ["part_load"], target).withColumn(
            "load_id", coalesce("load_id", "part_load")
        )
        if table.keys:
            load_id = expr(
                f"max_by(load_id, struct({', '.join(table.precedence)})) AS load_id"
            )
            df = (
                df.groupBy(*table.keys)
                .agg(expr(table.winner), load_id)
                .select("winner.*", "load_id")
            )
        df = df.withColumn("part_load", lit(_COMPACTED)).hint("rebalance", "load_id")
        with Scratch(self.spark, self._pending, lasting=True) as staging:
            self._commit(
                table, [self._copied(df, ddl, ["part_load"], target, None, staging)]
            )
        if folders.size(self.spark, target) >= generation_bytes:
            folders.create(self.spark, self._newest(table, ahead=1))
        self.register(table)

    def recover(self, table: Table) -> None:
        """Complete the table's interrupted write, if any. Called at the start of every write."""
        if table in self._linked:
            raise ValueError(
                f"{table.name} is linked to files outside the warehouse and is read-only."
            )
        if overwrites := self._journal(table).unfinished():
            self._finish(table, overwrites)

    @property
    def _pending(self) -> str:
        return f"{self.root}/pending"

    def _journal(self, table: Table) -> Journal:
        return Journal(self.spark, f"{self._pending}/{table.layer}.{table.name}.json")

    def _unfinished(self, table: Table) -> PendingOverwrite | None:
        return next(iter(self._journal(table).unfinished()), None)

    @staticmethod
    def _require_loads(table: Table) -> None:
        if table.layout != BY_LOAD:
            raise ValueError(f"{table.name} is not partitioned by load.")

    def _newest(self, table: Table, ahead: int = 0) -> str:
        """Return the path of the generation that receives new loads, offset by `ahead` generations."""
        generation_paths = folders.glob_paths(
            self.spark, f"{self.path(table)}/generation=*"
        )
        latest_generation = max(
            (int(path.rpartition("=")[2]) for path in generation_paths), default=0
        )
        return f"{self.path(table)}/generation={latest_generation + ahead}"

    def _is_compacted(self, table: Table, name: str) -> bool:
        compacted_paths = folders.glob_paths(
            self.spark, f"{self.path(table)}/generation=*/part_load={_COMPACTED}"
        )
        if not compacted_paths:
            return False
        return (
            not self._scan("load_id string", [], *compacted_paths)
            .filter(col("load_id") == name)
            .isEmpty()
        )

    def _scan(
        self, ddl: str, partition_cols: Sequence[str], *paths: str, **options: str
    ) -> DataFrame:
        ddl = ", ".join([ddl, *(f"{name} string" for name in partition_cols)])
        existing_paths = [
            path for path in paths if path and folders.exists(self.spark, path)
        ]
        if not existing_paths:
            return create_local_frame(self.spark, [], ddl)
        return self.spark.read.schema(ddl).options(**options).parquet(*existing_paths)

    def _stored(
        self,
        table: Table,
        ddl: str,
        partition_cols: list[str],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table with its partition columns, as if any pending overwrite had completed."""
        root = self.path(table)
        pending = self._unfinished(table)
        by_path = partitions is not None and len(partitions) <= MAX_NAMED_PARTITIONS
        paths = (
            [
                f"{root}/{_partition_path(partition_cols, partition)}"
                for partition in partitions
            ]
            if by_path
            else [root]
        )
        df = self._scan(ddl, partition_cols, *paths, basePath=root)
        if pending:
            replaced = pending.replaced
            is_stale = (
                lit(True)
                if replaced is None
                else _partition_key(pending.levels).isin(replaced)
            )
            if pending.target != root:
                is_stale &= col("generation") == pending.target.rpartition("=")[2]
            df = df.filter(~is_stale).unionByName(
                self._scan(ddl, partition_cols, pending.copy)
            )
        return (
            df
            if partitions is None
            else df.filter(_partition_key(partition_cols).isin(sorted(partitions)))
        )

    @staticmethod
    def _with_partitions(table: Table, df: DataFrame) -> DataFrame:
        columns = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in table.schema
        ]
        return df.selectExpr(
            *columns, *(f"{expression} AS {name}" for name, expression in table.layout)
        )

    def _clustered(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Shuffle by the partition columns to reduce the file count. Large writes also split skewed partitions."""
        if estimate_input_bytes(df) > SMALL_WRITE_BYTES:
            return df.hint("rebalance", *partition_cols)
        # File creation dominates small writes, and rebalancing would make a single task create every file.
        return df.repartition(
            self.spark.sparkContext.defaultParallelism, *partition_cols
        )

    @staticmethod
    def _overwrite(
        df: DataFrame, partition_cols: Sequence[str], target: str, mode: str = "dynamic"
    ) -> None:
        df.write.option("partitionOverwriteMode", mode).partitionBy(
            *partition_cols
        ).parquet(target, mode="overwrite")

    def _copied(
        self,
        df: DataFrame,
        ddl: str,
        partition_cols: list[str],
        target: str,
        replaced: Collection[str] | None,
        copies: Scratch,
    ) -> PendingOverwrite:
        """Stage `df` for an overwrite, since it may be derived from the same partitions it will replace."""
        staging_path = f"{copies.path}/{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        written = sorted(
            "/".join(row)
            for row in self._scan(ddl, partition_cols, staging_path)
            .select(partition_cols)
            .distinct()
            .collect()
        )
        replaced = None if replaced is None else sorted({*replaced, *written})
        return PendingOverwrite(
            target, ddl, partition_cols, staging_path, written, replaced
        )

    def _commit(self, table: Table, overwrites: list[PendingOverwrite]) -> None:
        self._journal(table).note(overwrites)
        self._finish(table, overwrites)

    def _finish(self, table: Table, overwrites: list[PendingOverwrite]) -> None:
        for pending in overwrites:
            df = self._scan(pending.ddl, pending.levels, pending.copy)
            if len(pending.written) > 1:
                df = self._clustered(df, pending.levels)
            elif pending.written:
                # Use literal partition values so Spark skips sorting by partition before the write.
                df = df.withColumns(
                    dict(zip(pending.levels, map(lit, pending.written[0].split("/"))))
                )
            self._overwrite(
                df,
                pending.levels,
                pending.target,
                "static" if pending.replaced is None else "dynamic",
            )
            for empty_partition in set(pending.replaced or ()).difference(
                pending.written
            ):
                self._scan(pending.ddl, []).write.parquet(
                    f"{pending.target}/{_partition_path(pending.levels, empty_partition)}",
                    "overwrite",
                )
        self._journal(table).clear()
