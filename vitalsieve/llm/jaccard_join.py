"""Exact self-join of documents on the Jaccard similarity of their word shingles.

The join operates in the metric space of shingle sets. Pivots partition a region into Voronoi cells,
and the triangle inequality determines which sets near a boundary must be replicated to a
neighbouring cell. Cells are joined recursively: by Spark while they are too large for one task,
then locally within the task.

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The recursion
therefore does not start from the whole corpus. Identical sets are deduplicated, sets with too many
unique shingles are pruned, and the initial regions group sets that share one of their rarest
shingles (prefix filtering). None of these steps loses a match.

Text that is null or has no words has an empty set and matches nothing. Every row counts as a
document, even if the row or its ``doc_id`` is duplicated. Shingles are compared by 64-bit hash.
"""

from collections import deque
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from vitalsieve.llm.batches import flatten_lists
from vitalsieve.llm.components import connected_components
from vitalsieve.llm.rows import replicate_rows, row_identity
from vitalsieve.llm.shingles import shingle_set
from vitalsieve.llm.voronoi import SetSpace, find_region_links, split_voronoi_cells
from vitalsieve.operators.groups import Lookup, attach, null_safe_join
from vitalsieve.workspace import freeing_shuffles, pin, checkpoint_partitioned

_EDGE_SCHEMA = "node long, other long"
_PIVOT_DRAWS = 32
# A cell is split again only if its load is at most this fraction of its parent region's.
_SHRINK_THRESHOLD = 0.75
# Fixed processing cost per set, measured in shingles. Bounds the number of sets per task.
_SET_OVERHEAD = 1000
# Extra fraction of the hash range to probe for unique shingles, beyond the minimum required.
_PROBE_MARGIN = 0.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Document match criteria and the maximum number of a region's shingles per task."""

    threshold: float = 0.8
    shingle_words: int = 5
    task_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1] and a shingle must have a word"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold's decimal value as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)


NEAR_DUPLICATE_CONFIG = SimilarityConfig()


def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per document.

    Components are the connected components of the similarity graph. A component's id is its
    smallest ``doc_id``, and is null only if all its ids are null. Other columns are ignored.
    """
    assigned = _assign_components(docs, col("doc_id"), config)
    groups = assigned.filter("size > 0").groupBy("group")
    components = groups.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    return attach(assigned, components.filter("members > 1"), ["group"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first", "doc_id").alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Keep one row per component, with the smallest ``doc_id``, plus all rows without words."""
    identity = row_identity(docs, "doc_id", "text")
    assigned = _assign_components(docs, identity, config).filter("size > 0")
    canonical_tag = F.min(struct(isnull("doc_id"), "tag"))["tag"]
    components = assigned.groupBy("group").agg(
        canonical_tag.alias("first"), F.count("*").alias("members")
    )
    dedup_plan = (
        attach(assigned, components.filter("members > 1"), ["group"], "inner")
        .groupBy(col("tag").alias("identity"))
        .agg(
            F.count("*").alias("found"),
            F.max((col("tag") == col("first")).cast("int")).alias("copies"),
        )
    )
    return replicate_rows(docs, identity, dedup_plan).select("row.*")


def jaccard_pairs(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Return all matching pairs of sets as ``doc_id``, a larger ``other_id`` and ``similarity``.

    Each distinct set is represented by its smallest id, and every other document with that set is
    paired with this id at similarity 1. Unlike the components, this output grows quadratically
    with the size of a near-duplicate cluster.
    """
    fingerprints = pin(
        _build_shingle_sets(docs, config).drop("shingles").filter("size > 0")
    )
    sets, members, _ = _build_regions(docs, fingerprints, config)
    edges = _group_into_tiles(
        members.withColumn("label", col("node")), sets, config
    ).applyInArrow(
        lambda tile: _find_all_edges(tile, config.ratio),
        f"{_EDGE_SCHEMA}, similarity double",
    )

    canonical_ids = Lookup(
        fingerprints.groupBy("digest").agg(F.min("doc_id").alias("first")), ["digest"]
    )
    node_doc_ids = canonical_ids.join(sets.select("node", "digest")).drop("digest")
    near_pairs = (
        edges.distinct()
        .join(node_doc_ids, "node")
        .join(node_doc_ids.toDF("other", "doc_id"), "other")
    )
    exact_pairs = (
        canonical_ids.join(fingerprints)
        .filter("doc_id != first")
        .withColumn("similarity", lit(1.0))
    )
    pair_cols = least("first", "doc_id"), greatest("first", "doc_id"), "similarity"
    return (
        near_pairs.select(*pair_cols)
        .union(exact_pairs.select(*pair_cols))
        .toDF("doc_id", "other_id", pair_cols[2])
    )


def _assign_components(
    docs: DataFrame, tag: Column, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``tag``, ``size`` and the component key ``group`` per document."""
    threshold = config.ratio
    fingerprints = pin(
        _build_shingle_sets(docs, config, tag.alias("tag")).drop("shingles")
    )
    sets, members, pivot_edges = _build_regions(docs, fingerprints, config)

    # Pivot edges connect most of a large near-duplicate cluster, and small regions connect nearly
    # all the rest. Labelling these sets first avoids comparing them pairwise.
    roots = connected_components(pivot_edges)
    for subset in (members.filter("load <= 1"), members.filter("load > 1")):
        if subset.isEmpty():
            continue
        labelled = subset.join(roots, "node", "left").withColumn(
            "label", coalesce("root", "node")
        )
        tiles = _group_into_tiles(pin(labelled), sets, config)
        edges = pin(
            tiles.applyInArrow(
                lambda tile: _find_spanning_edges(tile, threshold), _EDGE_SCHEMA
            )
        )
        if not edges.isEmpty():
            roots = connected_components(edges.union(roots))

    digest_roots = sets.join(roots, "node", "left").select(
        "digest", coalesce("root", "node")
    )
    component_key = struct("root", when(isnull("root"), col("digest")).alias("digest"))
    return attach(
        fingerprints, digest_roots.toDF("digest", "root"), ["digest"]
    ).withColumn("group", component_key)


def _build_regions(
    docs: DataFrame, fingerprints: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate sets, their region assignments and their edges to pivots."""
    with freeing_shuffles(docs.sparkSession):
        sets = _filter_candidate_sets(docs, fingerprints, config)
        return sets, *_split_regions(_build_initial_regions(sets, config), sets, config)


def _build_shingle_sets(
    docs: DataFrame, config: SimilarityConfig, *carried: Column
) -> DataFrame:
    """Return each document's ``doc_id``, ``shingles``, set ``size`` and 128-bit ``digest``."""
    shingles = shingle_set("text", config.shingle_words).alias("shingles")
    digest_parts = xxhash64("shingles").alias("high"), xxhash64(
        lit(1), "shingles"
    ).alias("low")
    return docs.select("doc_id", shingles, *carried).withColumns(
        {"size": size("shingles").cast("long"), "digest": struct(*digest_parts)}
    )


def _filter_candidate_sets(
    docs: DataFrame, fingerprints: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct sets with a ``node`` id, pruning those that provably have no match.

    A set cannot match if too many of its shingles are unique to it. For most sets, the shingles in
    a subrange of the hash space are enough to prove this, so only those are shuffled.

    Shingles are shuffled with only their ``doc_id``. Every copy of a set contains all its shingles,
    so a shingle is unique to a set if its document frequency equals the copy count of the lowest-id
    document containing it. Sets that share a minimum id have ambiguous counts, so all are kept.
    """
    probe_fraction = min(1 - config.threshold + _PROBE_MARGIN, 1)
    postings = _build_shingle_sets(docs, config).select(
        "doc_id", explode("shingles").alias("shingle")
    )
    doc_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    unique_counts = (
        postings.filter(col("shingle") <= int(probe_fraction * 2**64) - 2**63 - 1)
        .groupBy("shingle")
        .agg(*doc_aggs)
        .groupBy("doc_id", "holders")
        .agg(F.count("*").alias("private"))
    )
    by_digest = fingerprints.filter("size > 0").groupBy(
        "digest.high", "digest.low", "size"
    )
    set_stats = null_safe_join(
        by_digest.agg(*doc_aggs), unique_counts, ["doc_id", "holders"]
    )
    may_match = _passes_overlap_filter(coalesce("private", lit(0)), config.ratio)
    is_candidate = bool_or(may_match) | (F.count("*") > 1)
    candidates = (
        set_stats.groupBy("doc_id").agg(is_candidate.alias("stays")).filter("stays")
    )
    texts = attach(
        docs.select("doc_id", "text"), candidates.select("doc_id"), ["doc_id"], "semi"
    )
    sets = (
        _build_shingle_sets(texts, config)
        .drop("doc_id")
        .filter("size > 0")
        .dropDuplicates(["digest"])
    )
    return checkpoint_partitioned(
        sets.withColumn("node", monotonically_increasing_id())
    )


def _join_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each member's ``shingles``. Sets are partitioned by digest, so only members shuffle."""
    with_digest = members.join(sets.select("node", "digest"), "node")
    return with_digest.join(sets.select("digest", "shingles"), "digest").drop("digest")


def _passes_overlap_filter(num_excluded: Column, min_overlap: Fraction) -> Column:
    """Check that a set keeps ``min_overlap`` of its ``size`` without ``num_excluded`` shingles."""
    return (col("size") - num_excluded) * min_overlap.denominator >= col(
        "size"
    ) * min_overlap.numerator


def _passes_positional_filter(other_size: Column, threshold: Fraction) -> Column:
    """Check that a set, excluding its ``rarer`` shingles, can still match one of ``other_size``."""
    scaled_max_overlap = (col("size") - col("rarer")) * (
        threshold.numerator + threshold.denominator
    )
    return scaled_max_overlap >= (col("size") + other_size) * threshold.numerator


def _build_initial_regions(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (``region``, ``node``, ``size``, ``rarer``, ``resident``) rows covering every match.

    With shingles ordered by ascending frequency, two matching sets must share one within a short
    prefix. The prefix is shorter still for the smaller set, which is the resident. The region id is
    the lowest node containing that shingle, so a cluster of similar texts maps to few regions.
    ``rarer`` counts the preceding shingles and is lowest for a cluster's most representative set.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("region")
    )
    # Pinning makes both join sides plain shuffles, so AQE can split skewed shingle partitions.
    shared_postings = postings.join(pin(shingle_stats.filter("holders > 1")), "shingle")
    shingle_counts = shared_postings.groupBy(
        "node", "size", "holders", "region"
    ).count()
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("region")
    )
    threshold = config.ratio
    return (
        shingle_counts.withColumn(
            "rarer", col("size") - F.sum("count").over(frequency_window)
        )
        .filter(_passes_overlap_filter(col("rarer"), threshold))
        .groupBy("region", "node", "size")
        .agg(F.min("rarer").alias("rarer"))
        .withColumn("resident", _passes_positional_filter(col("size"), threshold))
    )


def _load(config: SimilarityConfig) -> Column:
    """Estimate a group's workload as a multiple of one task's capacity."""
    return F.sum(col("size") + _SET_OVERHEAD) / config.task_shingles


def _split_regions(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Split regions until they fit in a task or stop shrinking; return members and pivot edges."""
    columns = [*members.columns, "load"]
    members = pin(members.withColumn("parent_load", lit(float("inf"))))
    leaf_members = []
    edges = [members.select("node", col("node").alias("other")).limit(0)]
    for level in count():
        region_stats = members.groupBy("region").agg(
            _load(config).alias("load"),
            F.min("size").alias("smallest"),
            (bool_or("resident") & (F.count("*") > 1)).alias("has_pairs"),
            _load(config)
            .between(1, _SHRINK_THRESHOLD * F.min("parent_load"))
            .alias("splits"),
        )
        region_lookup = Lookup(region_stats.filter("has_pairs"), ["region"])
        candidates = region_lookup.join(members, "inner").filter(
            _passes_positional_filter(col("smallest"), config.ratio)
        )
        leaf_members.append(candidates.filter("NOT splits").select(columns))
        if region_lookup.summary.filter("splits").isEmpty():
            return reduce(DataFrame.union, leaf_members), reduce(DataFrame.union, edges)
        to_split = candidates.filter("splits").select(columns)
        members = pin(_partition_large_regions(to_split, sets, config, level))
        edges.append(members.select("node", "other").dropna())


def _partition_large_regions(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig, level: int
) -> DataFrame:
    """Hash-partition large regions across tasks, replicating a region's sampled pivots to each."""
    num_shards = ceil("load")
    node_hash = xxhash64("node", lit(level))
    pivots = (
        members.filter("resident")
        .groupBy("region", pmod(node_hash, lit(_PIVOT_DRAWS)))
        .agg(min_by(struct("*"), struct("rarer", node_hash)).alias("pivot"))
        .select("pivot.*")
        .withColumn("share", explode(sequence(lit(0), num_shards - 1)))
        .withColumn("is_pivot", lit(True))
    )
    sharded = members.withColumns(
        {"share": pmod(node_hash, num_shards), "is_pivot": lit(False)}
    )
    assigned = (
        _join_shingles(sharded.unionByName(pivots), sets)
        .groupBy("region", "share")
        .applyInArrow(
            lambda share: _assign_to_cells(share, config.ratio),
            "region long, node long, size long, rarer long, load double, other long, "
            "resident boolean, cell long",
        )
    )
    subregions = assigned.withColumn("region", xxhash64("region", "cell"))
    return subregions.withColumnRenamed("load", "parent_load")


def _group_into_tiles(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> GroupedData:
    """Join members to their shingles and group them into tasks of bounded size.

    A region that pivots could not split is divided into blocks that are compared pairwise. Sets
    with the same ``label`` need no comparison, so blocks of a region's dominant label are paired
    only with the blocks holding its other labels (``loose_blocks``).
    """
    label_loads = members.groupBy("region", "label").agg(_load(config).alias("load"))
    total_load = F.sum("load")
    main_load = F.max("load")
    layout = label_loads.groupBy("region").agg(
        F.count("*").alias("labels"),
        max_by("label", "load").alias("main_label"),
        when(total_load > 1, ceil(main_load)).otherwise(0).alias("main_blocks"),
        ceil(total_load - main_load).alias("loose_blocks"),
    )
    num_other_blocks = col("loose_blocks")
    node_hash = xxhash64("node")
    is_main = (col("label") == col("main_label")) & (col("main_blocks") > 0)
    block_id = when(
        is_main, num_other_blocks + pmod(node_hash, "main_blocks")
    ).otherwise(pmod(node_hash, num_other_blocks))
    num_paired_blocks = when(is_main, num_other_blocks).otherwise(
        num_other_blocks + col("main_blocks")
    )
    return (
        _join_shingles(
            attach(members, layout.filter("labels > 1"), ["region"], "inner"), sets
        )
        .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumn("tile", array_sort(array(block_id, "partner")))
        .select("region", "tile", "node", "label", "rarer", "resident", "shingles")
        .groupBy("region", "tile")
    )


def _open(rows: pa.Table, threshold: Fraction) -> tuple[pa.Table, SetSpace, np.ndarray]:
    """Return a task's rows (most representative first), their ``SetSpace`` and a resident mask."""
    rows = rows.sort_by([("rarer", "ascending"), ("node", "ascending")])
    return (
        rows,
        SetSpace(*flatten_lists(rows["shingles"]), threshold),
        rows["resident"].to_numpy(),
    )


def _assign_to_cells(share: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one row per member and cell, with the first matching sampled pivot as ``other``."""
    rows, space, is_resident = _open(share, threshold)
    nodes = rows["node"].to_numpy()
    is_pivot = rows["is_pivot"].to_numpy()
    row_indices = np.arange(len(rows))

    matches = np.array(
        [space.measure(pivot, row_indices)[1] for pivot in row_indices[is_pivot]]
    )
    matches &= nodes[is_pivot, None] != nodes
    matched_pivots = pa.array(
        nodes[is_pivot][matches.argmax(axis=0)], mask=~matches.any(axis=0)
    )
    rows = rows.select(["region", "node", "size", "rarer", "load"]).append_column(
        "other", matched_pivots
    )

    _, distances, _ = space.spread_pivots(row_indices, is_pivot, _PIVOT_DRAWS)
    in_cell, is_cell_resident = map(
        np.array, zip(*split_voronoi_cells(distances, is_resident, space.radius))
    )
    cell_idx, member_idx = np.nonzero(in_cell & ~is_pivot)
    assigned = rows.take(member_idx).append_column(
        "resident", pa.array(is_cell_resident[cell_idx, member_idx])
    )
    return assigned.append_column("cell", pa.array(cell_idx))


def _find_spanning_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return an edge from each label in a tile to the smallest label it is connected to."""
    rows, space, is_resident = _open(tile, threshold)
    old_labels = rows["label"].to_numpy()
    new_labels = old_labels.copy()
    deque(find_region_links(space, is_resident, new_labels), maxlen=0)
    labels, first_indices = np.unique(old_labels, return_index=True)
    is_merged = labels != new_labels[first_indices]
    return pa.table(
        {"node": labels[is_merged], "other": new_labels[first_indices][is_merged]}
    )


def _find_all_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    rows, space, is_resident = _open(tile, threshold)
    nodes = rows["node"].to_numpy()
    edges = [(nodes[:0], nodes[:0], np.empty(0))] + [
        (
            np.minimum(nodes[pivot], nodes[matches]),
            np.maximum(nodes[pivot], nodes[matches]),
            1 - distance,
        )
        for pivot, matches, distance in find_region_links(space, is_resident)
    ]
    return pa.table(
        list(map(np.concatenate, zip(*edges))), ["node", "other", "similarity"]
    )
