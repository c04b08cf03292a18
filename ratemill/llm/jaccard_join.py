"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are grouped, and each group's token union is stored. A query's overlap with the union is an upper
bound on its overlap with any member, so only groups whose bound reaches the threshold are verified (Li, Yu and
Koudas, "LES3: Learning-based Exact Set Similarity Search"). The bound is applied three times, each time more
tightly and on fewer rows:

1. against all other documents combined, which prunes documents whose text is mostly unique;
2. against the matrix rows of a query's rarest tokens, which yields a few candidate groups;
3. against the full token union of each candidate group.

Exact duplicates are joined only once. Links are counted and reduced to a spanning forest inside the task that finds
them, so matching pairs are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from ratemill.llm.frames import (
    Workspace,
    broadcast_if_small,
    document_key,
    materialize,
    wrap,
)
from ratemill.llm.packed import BUCKET_KEYS, map_blocks
from ratemill.llm.shards import SHARD_BYTES, factorize
from ratemill.llm.shingles import min_overlap, shingle_sets, summarise_sets
from ratemill.operators.components import connected_components, local_components
from ratemill.operators.joins import lookup_join

_GROUP_SCHEMA = "nodes array<long>, copies array<long>, sizes array<long>, tokens array<long>, membership binary"
_GROUP_COLUMNS = ("nodes", "copies", "sizes", "tokens", "membership")
_LINKS_SCHEMA = "node long, other long, links long"
# Tokens per matrix multiplication, small enough that float32 overlap counts are exact.
_PRODUCT_TOKENS = 1 << 14


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for the Jaccard self-join.

    Two documents are linked if their sets of `width`-word shingles are at least `percent` percent similar.
    The other fields control task size.
    """

    width: int = 5
    percent: int = 75
    group_documents: int = 128
    group_tokens: int = 200_000
    task_links: int = 1_000_000
    shard_bytes: int = SHARD_BYTES
    bucket_keys: int = BUCKET_KEYS

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be 1 to 100 percent."
            )


@dataclass(frozen=True)
class _Group:
    """A stored group: its members, the union of their `tokens`, and a bit-packed member-by-token matrix."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    membership: bytes

    @classmethod
    def read(cls, row: dict, prefix: str = "") -> "_Group":
        *arrays, membership = (row[prefix + name] for name in _GROUP_COLUMNS)
        return cls(*(values.to_numpy() for values in arrays), membership)

    def opened(self) -> np.ndarray:
        bits = np.frombuffer(self.membership, np.uint8).reshape(len(self.nodes), -1)
        return np.unpackbits(bits, axis=1, count=len(self.tokens))


def _assign_groups(candidates: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Group sets by their most frequent band, salting oversized bands to keep group sizes bounded."""
    bands = candidates.select("node", explode("bands").alias("band"))
    band_counts = lookup_join(bands, bands.groupBy("band").count(), "band")
    top_bands = band_counts.groupBy("node").agg(
        F.max(struct("count", "band"))["band"].alias("band")
    )
    members = candidates.drop("bands").join(top_bands, "node")
    load_factor = greatest(
        F.count("*") / config.group_documents, F.sum("n_shingles") / config.group_tokens
    )
    members_with_parts = lookup_join(
        members, members.groupBy("band").agg(ceil(load_factor).alias("parts")), "band"
    )
    group_id = xxhash64("band", pmod(xxhash64("digest"), col("parts")))
    return members_with_parts.select("key", "node", "copies", group_id.alias("group"))


def _build_groups(docs: DataFrame, assignments: DataFrame, width: int) -> DataFrame:
    """Build one row per group from the texts of its members."""

    def build_group(row: dict) -> Iterator[dict]:
        nodes, copies, texts = row["members"].flatten()
        sets = shingle_sets(texts, width)
        membership = np.zeros((len(nodes), len(sets.union)), bool)
        membership[sets.owners, sets.tokens] = True
        member_fields = {
            "nodes": nodes.to_numpy(),
            "copies": copies.to_numpy(),
            "sizes": membership.sum(axis=1),
        }
        token_fields = {
            "tokens": sets.union.view(np.int64),
            "membership": np.packbits(membership, axis=1).tobytes(),
        }
        yield {"group": row["group"], **member_fields, **token_fields}

    texts = docs.select(document_key().alias("key"), "text").join(
        broadcast_if_small(assignments, 120), "key"
    )
    grouped_df = texts.groupBy("group").agg(
        collect_set(struct("node", "copies", "text")).alias("members")
    )
    return map_blocks(grouped_df, build_group, f"group long, {_GROUP_SCHEMA}")


def _build_probes(groups: DataFrame, percent: int, workspace: Workspace) -> DataFrame:
    """Return the prefix filter entries used to find candidate group pairs: (group, n_tokens, token, as_smaller).

    Tokens are ordered by how many groups contain them. Two similar sets must share a token in their prefixes, and the
    smaller set needs an even shorter prefix. Boilerplate tokens sort last, so they are rarely used as probes.
    """

    def select_prefix_tokens(row: dict) -> Iterator[dict]:
        group = _Group.read(row)
        positions, counts = (values.to_numpy() for values in row["shared"].flatten())
        frequencies = np.ones(len(group.tokens), np.int64)
        frequencies[positions] = counts
        order = np.argsort(frequencies, kind="stable")
        is_probe, in_short_prefix = np.zeros((2, len(order)), bool)
        for member_bits, size in zip(group.opened(), group.sizes):
            member_tokens = order[member_bits[order] > 0]
            overlap_with_larger = -(-2 * percent * size // (100 + percent))
            is_probe[member_tokens[: size - min_overlap(size, percent) + 1]] = True
            in_short_prefix[member_tokens[: size - overlap_with_larger + 1]] = True
        is_probe &= frequencies > 1
        entries = {
            "token": group.tokens[is_probe],
            "as_smaller": in_short_prefix[is_probe],
        }
        yield {"group": row["group"], "n_tokens": len(order), **entries}

    matrix = groups.select("group", posexplode("tokens").alias("place", "token"))
    token_counts = workspace.keep(matrix.groupBy("token").count().filter("count > 1"))
    entries = matrix.join(broadcast_if_small(token_counts, 64), "token")
    shared_tokens = entries.groupBy("group").agg(
        collect_list(struct("place", "count")).alias("shared")
    )
    schema = "group long, n_tokens long, token array<long>, as_smaller array<boolean>"
    prefixes = map_blocks(
        groups.join(shared_tokens, "group"), select_prefix_tokens, schema
    )
    return prefixes.select(
        "group", "n_tokens", inline(arrays_zip("token", "as_smaller"))
    )


def _join_candidate_groups(groups: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one row per pair of groups that share a probe token. The smaller group is the query side."""
    sort_key = struct("n_tokens", "group")
    short_prefixes = probes.filter("as_smaller").select("token", sort_key.alias("one"))
    matches = short_prefixes.join(
        probes.select("token", sort_key.alias("two")), "token"
    ).filter("one != two")
    pairs = matches.selectExpr(
        "least(one, two).group AS query_group", "greatest(one, two).group AS group"
    ).distinct()
    queries = groups.toDF(*(f"query_{name}" for name in groups.columns))
    return pairs.join(queries, "query_group").join(groups, "group")


def _find_links(queries: _Group, group: _Group, percent: int) -> Iterator[dict]:
    """Compare two groups and yield each matched set's count of linked rows and smallest locally connected node."""
    _, query_idx, group_idx = np.intersect1d(
        queries.tokens, group.tokens, assume_unique=True, return_indices=True
    )
    query_bits = queries.opened()[:, query_idx]
    candidates = np.flatnonzero(
        query_bits.sum(axis=1) >= min_overlap(queries.sizes, percent)
    )
    if not len(candidates):
        return
    query_bits, group_bits = query_bits[candidates], group.opened()[:, group_idx]
    overlap = np.zeros((len(query_bits), len(group_bits)), np.int64)
    for start in range(0, len(group_idx), _PRODUCT_TOKENS):
        left, right = (
            bits[:, start : start + _PRODUCT_TOKENS].astype(np.float32)
            for bits in (query_bits, group_bits)
        )
        overlap += (left @ right.T).astype(np.int64)
    is_similar = 100 * overlap >= percent * (
        queries.sizes[candidates, None] + group.sizes - overlap
    )
    query_rows, group_rows = np.nonzero(
        np.triu(is_similar, 1) if queries is group else is_similar
    )
    query_rows = candidates[query_rows]
    nodes, endpoints = np.unique(
        np.concatenate([queries.nodes[query_rows], group.nodes[group_rows]]),
        return_inverse=True,
    )
    link_counts = np.bincount(
        endpoints,
        np.concatenate([group.copies[group_rows], queries.copies[query_rows]]),
    )
    roots = nodes[local_components(len(nodes), *endpoints.reshape(2, -1))]
    for node, root, count in zip(nodes.tolist(), roots.tolist(), link_counts.tolist()):
        yield {"node": node, "other": root, "links": int(count)}


def _compute_links(
    docs: DataFrame,
    candidates: DataFrame,
    config: JaccardJoinConfig,
    workspace: Workspace,
) -> DataFrame:
    """Compute similarity links within each group and between candidate group pairs."""

    def link_within(row: dict) -> Iterator[dict]:
        group = _Group.read(row)
        return _find_links(group, group, config.percent)

    def link_between(row: dict) -> Iterator[dict]:
        return _find_links(_Group.read(row, "query_"), _Group.read(row), config.percent)

    groups = workspace.keep(
        _build_groups(
            docs, workspace.keep(_assign_groups(candidates, config)), config.width
        )
    )
    pairs = _join_candidate_groups(
        groups, workspace.keep(_build_probes(groups, config.percent, workspace))
    )
    return map_blocks(
        groups.filter(F.size("nodes") > 1), link_within, _LINKS_SCHEMA
    ).union(map_blocks(pairs, link_between, _LINKS_SCHEMA))


def _find_components(
    links: DataFrame, links_per_task: int, workspace: Workspace
) -> DataFrame:
    """Return each non-root `node` with the smallest node of its connected component as `component`.

    Each task first contracts about `links_per_task` edges to star graphs, which leaves little work for the
    distributed connected components step.
    """

    def contract_to_stars(edges: pa.Table) -> pa.Table:
        nodes, endpoints = factorize(np.concatenate([edges["node"], edges["other"]]))
        roots = nodes[local_components(len(nodes), *endpoints.reshape(2, -1))]
        return pa.table({"node": nodes[roots < nodes], "other": roots[roots < nodes]})

    n_tasks = links.count() // links_per_task + 1
    partitioned_links = links.select(
        "node", "other", pmod(xxhash64("node"), lit(n_tasks)).alias("task")
    )
    forest = workspace.keep(
        partitioned_links.groupBy("task").applyInArrow(
            contract_to_stars, "node long, other long"
        )
    )
    return (
        connected_components(forest)
        if n_tasks > 1
        else forest.toDF("node", "component")
    )


def _classify(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return each row's `key`, `n_shingles`, `n_links` and `first`, the smallest key in its connected component."""
    with Workspace(docs.sparkSession) as workspace:
        summaries = summarise_sets(
            docs,
            workspace,
            config.width,
            config.percent,
            config.shard_bytes,
            config.bucket_keys,
        )
        representative = F.min(struct("key", "n_shingles", "reach", "bands")).alias(
            "first"
        )
        sets = (
            summaries.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.count("*").alias("copies"), representative)
        )
        sets = workspace.keep(
            sets.select(
                "digest",
                "copies",
                "first.*",
                monotonically_increasing_id().alias("node"),
            )
        )
        links = workspace.keep(
            _compute_links(docs, sets.filter("reach > copies"), config, workspace)
        )

        linked = (
            links.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(sets["node", "key"], "node")
        )
        linked = linked.join(
            _find_components(links, config.task_links, workspace), "node", "left"
        )
        linked = workspace.keep(
            linked.withColumn("component", coalesce("component", "node"))
        )
        min_keys = lookup_join(
            linked.drop("key"),
            linked.groupBy("component").agg(F.min("key").alias("first")),
            "component",
        )
        set_results = sets.join(min_keys, "node", "left").selectExpr(
            "digest",
            "coalesce(first, key) AS first",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        row_results = lookup_join(summaries, set_results, "digest", "left")
        defaults = {
            "first": coalesce("first", "key"),
            "n_links": coalesce("n_links", lit(0)),
        }
        return materialize(
            row_results.withColumns(defaults).select(
                "key", "n_shingles", "n_links", "first"
            )
        )


def find_similarity_classes(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    `n_links` counts the other rows with similarity at or above the threshold, and `component_id` is the smallest id
    in the row's connected component. A text shorter than the shingle width is a single shingle. Null texts and texts
    without words match nothing, and long texts are not truncated. Duplicate rows are linked like any identical texts;
    rows that only share an id are not. `component_id` is null only if every id in the component is null. Other
    columns are ignored, and an empty table gives an empty result. Shingles are compared by 64-bit hashes.
    """
    return _classify(docs, config).selectExpr(
        "key.doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def deduplicate_by_similarity(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from `find_similarity_classes`, with all its columns.

    Ties on id are broken by a hash of the text; if both are equal, an arbitrary row is kept. Rows without
    words match nothing, so they are all kept.
    """
    linked_df = _classify(docs, config).filter("n_links > 0")
    representative_counts = linked_df.groupBy("key").agg(
        count_if(col("key") == col("first")).alias("firsts")
    )
    duplicate_keys = materialize(representative_counts.filter("firsts != 1"))
    df = wrap(docs, key=document_key())
    deduped_df = df.join(broadcast_if_small(duplicate_keys, 80), "key", "left_anti")
    tied_keys = duplicate_keys.filter("firsts > 1")
    if not tied_keys.isEmpty():
        deduped_df = deduped_df.unionByName(
            df.join(
                broadcast_if_small(tied_keys, 80), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped_df.select("row.*")
