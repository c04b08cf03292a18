"""Pack documents into training sequences using hierarchical best-fit bin packing.

Each partition encodes and packs its own documents, so token ids are not shuffled. Nearly full bins are final.
Underfull bins are passed up a merge tree as items sized by their contents, and each node repacks them by best fit.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from ratemill.llm.frames import Workspace, broadcast_if_small, materialize
from ratemill.llm.shards import SHARD_BYTES, map_shards
from ratemill.llm.tokens import PIECES_DDL, Encoder, split_into_pieces

_PLACEMENT_DDL = "node long, bin long, offset long, residual long"
_POSITION_BITS = 36


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. A sequence holds `capacity` tokens and is final once its fill ratio reaches `nearly_full`.

    Each leaf of the tree packs `leaf_bytes` of text. A node has about `fan_in` children, each of which passes up its
    `residuals` emptiest bins and emits the rest unchanged. This bounds a node's work at a negligible cost in packing
    efficiency: best fit leaves at most one bin half empty, and any merge must involve such a bin.
    """

    capacity: int = 1024
    nearly_full: float = 0.99
    fan_in: int = 64
    residuals: int = 1024
    leaf_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.capacity < 1 or self.fan_in < 2:
            raise ValueError(
                "A sequence needs room for a token, and a node needs at least two children."
            )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    Returns each item's bin, identified by the index of the bin's first item, and its offset within that bin.
    """
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_fit_index = bisect_left(free_sizes, size)
        if best_fit_index == len(free_sizes):
            free_size, target_bin = capacity, item
        else:
            free_size = free_sizes[best_fit_index]
            target_bin = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        bins[item], offsets[item] = target_bin, capacity - free_size
        if not bins_by_free_size[free_size - size]:
            insort(free_sizes, free_size - size)
        bins_by_free_size[free_size - size].append(target_bin)
    return bins, offsets


def _pack_node(item_ids: np.ndarray, sizes: np.ndarray, config: PackingConfig) -> dict:
    """Pack one node's items. For each bin passed to the parent, its first item holds the filled size as `residual`."""
    bins, offsets = best_fit_decreasing(sizes, config.capacity)
    bin_sizes = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_sizes > 0) & (bin_sizes < config.nearly_full * config.capacity)
    )
    is_final = np.ones(len(sizes), bool)
    is_final[
        underfull[np.argsort(bin_sizes[underfull], kind="stable")[: config.residuals]]
    ] = False
    node = np.full(len(sizes), item_ids[0])
    return {
        "node": node,
        "bin": item_ids[bins],
        "offset": offsets,
        "residual": pa.array(bin_sizes, mask=is_final),
    }


def _merge_level(children: DataFrame, n_nodes: int, config: PackingConfig) -> DataFrame:
    """Pack one level's residual bins into `n_nodes` parents. `item` is a bin's id before the merge."""

    def pack_node(items: pa.Table) -> pa.Table:
        items = items.sort_by("bin")
        item_ids = items["bin"].to_numpy()
        return pa.table(
            {"item": item_ids}
            | _pack_node(item_ids, items["residual"].to_numpy(), config)
        )

    parent = pmod(xxhash64("node", lit(n_nodes)), lit(n_nodes)).alias("parent")
    items = children.filter(col("residual").isNotNull()).select(
        parent, "bin", "residual"
    )
    return items.groupBy("parent").applyInArrow(
        pack_node, f"item long, {_PLACEMENT_DDL}"
    )


def _resolve_bin_merges(leaves: DataFrame, config: PackingConfig) -> DataFrame:
    """Map each leaf `bin` that is merged into another to its final `target` bin and its pieces' offset `shift`."""
    level = leaves.filter(col("residual").isNotNull())
    n_nodes = level.select("node").distinct().count()
    bin_mapping = level.selectExpr("bin", "bin AS target", "0L AS shift")
    with Workspace(leaves.sparkSession) as workspace:
        while n_nodes > 1:
            n_nodes = -(-n_nodes // config.fan_in)
            level = workspace.keep(_merge_level(level, n_nodes, config))
            level_merges = level.selectExpr("item AS target", "bin AS merged", "offset")
            bin_mapping = bin_mapping.join(level_merges, "target", "left").selectExpr(
                "bin",
                "coalesce(merged, target) AS target",
                "shift + coalesce(offset, 0) AS shift",
            )
        return materialize(bin_mapping.filter("bin != target"))


def _pack_leaves(
    docs: DataFrame, encoder: Encoder, end_id: int, config: PackingConfig
) -> DataFrame:
    """Encode and pack each shard. A bin's id combines the partition id and position of its first piece."""
    n_pieces = 0

    def pack_leaf(shard: pa.RecordBatch) -> dict:
        nonlocal n_pieces
        doc_indices, pieces = split_into_pieces(
            *encoder.encode(shard["text"]), config.capacity, end_id
        )
        piece_ids = (
            (shard["partition"][0].as_py() << _POSITION_BITS)
            + n_pieces
            + np.arange(len(doc_indices))
        )
        n_pieces += len(doc_indices)
        return (
            {"doc_id": shard["doc_id"].take(doc_indices)}
            | pieces
            | _pack_node(piece_ids, pieces["length"], config)
        )

    text, weight = make_valid_utf8("text").alias("text"), octet_length("text").alias(
        "weight"
    )
    texts = docs.select("doc_id", text, weight, spark_partition_id().alias("partition"))
    ddl = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {PIECES_DDL}, {_PLACEMENT_DDL}"
    return map_shards(texts, pack_leaf, ddl, config.leaf_bytes)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    with_ids: bool = True,
) -> DataFrame:
    """Encode each document, append `end_id`, and assign its pieces to sequences.

    A document is split only if it exceeds the capacity: its first piece takes the remainder, and all others are full.
    Returns one row per piece with `doc_id`, `piece` (its number), `start` (its token offset in the document),
    `length`, `ids` (little-endian uint32), `ids_crc32`, `sequence_id` and `offset` within that sequence. The pieces of
    a sequence are contiguous from offset 0. If `with_ids` is false, `ids` is neither materialized nor returned.

    Null or empty text is just the end token, and long text is not truncated. Every row is packed, including duplicates
    and rows with a null id, and other columns are ignored. Pieces of equal length are packed in their order within the
    partition; the placement is materialized, so it is stable across reads. Empty input gives an empty result. The
    tokenizer file is read on the driver and sent to the executors.
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    pieces = _pack_leaves(docs, encoder, end_id, config).withColumn(
        "ids_crc32", crc32("ids")
    )
    leaves = materialize(pieces if with_ids else pieces.drop("ids"))
    placements = leaves.join(
        broadcast_if_small(_resolve_bin_merges(leaves, config), 64), "bin", "left"
    )
    piece_columns = leaves.drop("node", "bin", "offset", "residual").columns
    return placements.selectExpr(
        *piece_columns,
        "nvl(target, bin) AS sequence_id",
        "offset + nvl(shift, 0) AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with its `ids`, `length` and `pieces`."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    pieces = transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), "length", pieces.alias("pieces")
    )
