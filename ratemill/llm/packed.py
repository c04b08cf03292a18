"""Aggregate and join on per-word keys without creating a Spark row per word.

A row per word would shuffle several times the corpus size. Instead, each row is a *block*, such as a shard of
documents. A block's keys are reduced to sorted distinct integers and split into one compressed *part* per key range.
Spark shuffles each part to the *bucket* for its range. A key occurs at most once per block, so hot keys are combined
before the shuffle, and uniformly distributed keys fill all buckets evenly.
"""

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill.llm.shards import release_memory, run_starts, sort_with_indices

# Approximate number of keys that one task sorts at a time.
BUCKET_KEYS = 2_000_000
_SLICE_BYTES = 2 << 20
# Packed array header: dtype code, number of rows (-1 for a vector) and row length.
_HEADER = "<cqq"

# Sorted unsigned keys, and a matrix of values with one column per key.
KeyValueArrays = tuple[np.ndarray, np.ndarray]


def _downcast(values: np.ndarray) -> np.ndarray:
    return (
        values
        if values.dtype.kind == "f"
        else values.astype(np.min_scalar_type(values.max(initial=0)))
    )


def pack(values: np.ndarray) -> bytes:
    """Compress a vector or matrix of floats or non-negative integers, grouping bytes by significance first."""
    values = _downcast(values)
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    n_rows = len(values) if values.ndim == 2 else -1
    header = struct.pack(_HEADER, values.dtype.char.encode(), n_rows, values.shape[-1])
    return header + pa.compress(
        np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress an array written by `pack`. Integers are returned as int64."""
    type_code, n_rows, length = struct.unpack_from(_HEADER, packed)
    dtype = np.dtype(type_code.decode())
    body = packed[struct.calcsize(_HEADER) :]
    data = pa.decompress(
        body, abs(n_rows) * length * dtype.itemsize, "zstd", asbytes=True
    )
    values = np.stack(
        np.split(np.frombuffer(data, np.uint8), dtype.itemsize), axis=1
    ).view(dtype)
    values = values.reshape(length if n_rows < 0 else (n_rows, length))
    return values if dtype.kind == "f" else values.astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted keys."""
    return pack(np.diff(keys.astype(np.uint64), prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode keys written by `pack_keys`."""
    return np.cumsum(unpack(packed).view(np.uint64))


def keys_only(keys: np.ndarray) -> KeyValueArrays:
    """Return the keys with an empty value matrix."""
    return keys, np.zeros((0, len(keys)), np.int64)


def bucket_width(key_bits: int, n_keys: int, bucket_keys: int) -> int:
    """Return the key range width that holds about `bucket_keys` of `n_keys` uniformly distributed keys."""
    n_buckets = max(2, -(-n_keys // bucket_keys))
    return -(-(1 << key_bits) // n_buckets)


def _iter_records(rows: pa.RecordBatch | pa.Table) -> Iterator[dict]:
    """Yield rows as dictionaries, leaving list values as Arrow arrays."""
    names = rows.schema.names
    for cells in zip(*rows.columns):
        values = (
            cell.values if isinstance(cell, pa.ListScalar) else cell.as_py()
            for cell in cells
        )
        yield dict(zip(names, values))


def map_blocks(
    blocks: DataFrame, func: Callable[[dict], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply `func` to each block, producing zero or more rows with the schema `ddl`."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), step):
                rows = [
                    row
                    for block in _iter_records(batch.slice(start, step))
                    for row in func(block)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)
        release_memory()

    return blocks.mapInArrow(map_batches, ddl)


def split_into_buckets(
    blocks: DataFrame, get_entries: Callable[[dict], KeyValueArrays], width: int
) -> DataFrame:
    """Split the entries of each row, identified by `block`, into parts by key range: (block, bucket, keys, values)."""

    def split_block(block: dict) -> Iterator[dict]:
        keys, values = get_entries(block)
        buckets = keys // width
        starts = run_starts(buckets)
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            part = {
                "keys": pack_keys(keys[start:end]),
                "values": pack(values[:, start:end]),
            }
            yield {"block": block["block"], "bucket": int(buckets[start]), **part}

    return map_blocks(
        blocks, split_block, "block long, bucket long, keys binary, values binary"
    )


def sum_by_key(
    parts: DataFrame,
    finalize: Callable[[int, np.ndarray, np.ndarray], dict] | None = None,
    extra_ddl: str = "",
) -> DataFrame:
    """Sum values by key, returning one row per bucket: (bucket, keys, values, n_keys, totals).

    `finalize(bucket, keys, sums)` may override the stored `keys` and `values`, and populates the columns declared in
    `extra_ddl`. `totals` holds the sum of each row of the value matrix.
    """
    ddl = f"bucket long, keys binary, values binary, n_keys long, totals array<long>, {extra_ddl}".rstrip(
        ", "
    )
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        keys, order = sort_with_indices(
            np.concatenate([unpack_keys(part) for part in rows["keys"].to_pylist()])
        )
        values = np.hstack([unpack(part) for part in rows["values"].to_pylist()])
        starts = run_starts(keys)
        keys = keys[starts]
        sums = np.add.reduceat(values.take(order, axis=1), starts, axis=1)
        row = {"bucket": bucket, "keys": keys, "values": sums} | (
            finalize(bucket, keys, sums) if finalize else {}
        )
        stats = {"n_keys": len(row["keys"]), "totals": row["values"].sum(axis=1)}
        packed = {"keys": pack_keys(row["keys"]), "values": pack(row["values"])}
        return pa.Table.from_pylist([row | stats | packed], schema)

    return (
        parts.select("bucket", "keys", "values")
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, ddl)
    )


def stored_entries(rows: list[dict]) -> KeyValueArrays:
    """Unpack the keys and values of a single bucket row written by `sum_by_key`."""
    [row] = rows
    return unpack_keys(row["keys"]), unpack(row["values"])


def look_up(
    parts: DataFrame,
    table: DataFrame,
    n_values: int,
    read_entries: Callable[[list[dict]], KeyValueArrays] = stored_entries,
) -> DataFrame:
    """Look up each block's keys in a table with the same bucketing, returning (block, answers).

    `read_entries` converts the table's rows for one bucket into entries with `n_values` values per key. Missing keys
    get zeros. Decode `answers` with `unpack_lookup_results`.
    """
    ddl = "block long, bucket long, values binary"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def lookup_bucket(query_rows: pa.Table, table_rows: pa.Table) -> pa.Table:
        if not len(query_rows):
            return schema.empty_table()
        empty_entries = np.zeros(0, np.uint64), np.zeros((n_values, 0), np.int64)
        table_keys, values = (
            read_entries(list(_iter_records(table_rows)))
            if len(table_rows)
            else empty_entries
        )
        query_keys = [unpack_keys(part) for part in query_rows["keys"].to_pylist()]
        keys, order = sort_with_indices(np.concatenate(query_keys))
        indices = np.searchsorted(table_keys, keys)
        indices[np.pad(table_keys, (0, 1))[indices] != keys] = len(table_keys)
        values = np.pad(_downcast(values), [(0, 0), (0, 1)])
        output = np.empty((n_values, len(keys)), values.dtype)
        for output_row, row in zip(output, values, strict=True):
            output_row[order] = row[indices]
        part_results = np.split(
            output,
            np.cumsum([len(part) for part in query_keys[:-1]], dtype=int),
            axis=1,
        )
        return pa.table(
            [
                query_rows["block"],
                query_rows["bucket"],
                [pack(result) for result in part_results],
            ],
            schema=schema,
        )

    queries = parts.select("block", "bucket", "keys").groupBy("bucket")
    results = queries.cogroup(table.groupBy("bucket")).applyInArrow(lookup_bucket, ddl)
    sorted_results = sort_array(collect_list(F.struct("bucket", "values")))
    return results.groupBy("block").agg(sorted_results["values"].alias("answers"))


def unpack_lookup_results(results: pa.Array) -> np.ndarray:
    """Decode a block's `look_up` results into a matrix with one column per key, in key order."""
    return np.hstack([unpack(part) for part in results.to_pylist()])
