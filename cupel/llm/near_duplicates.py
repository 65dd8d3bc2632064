"""Near-duplicate detection using MinHash LSH and sequential Bayesian verification.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Each LSH bucket is keyed by its smallest node id, the *pivot*. Buckets with the same pivot form a
   neighbourhood, and a node's shingle set is shuffled there once, regardless of how many bands they share.
3. Each neighbourhood is split into bounded-size blocks, with its most central member replicated to all of them.
   A task verifies one block's candidates and emits only the edges that merge two groups, rather than all pairs.
4. Blocks in the same neighbourhood are then compared with each other, skipping pairs within its largest
   group so far. The cost of a large group is therefore proportional to its size times the number of
   *non-core* members: those that share a bucket with it but are not yet known to belong to it.
"""

import math
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from cupel.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    iter_row_blocks,
    concat_text_bytes,
)
from cupel.llm.frames import (
    DOCUMENT_KEY,
    annotate,
    join_materialized,
    document_key,
    select_id_and_text,
    configure_workers,
    materialize,
    workspace,
)
from cupel.llm.minhash import MinHashConfig, Tile
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup_join
from cupel.storage.folders import Folder

# Target number of shingles per block. Each document counts as at least ``MIN_WEIGHT`` shingles.
BLOCK_WEIGHT = 2**19
MIN_WEIGHT = 2**11

# Number of edges each task merges in memory before the distributed connected components step.
LINKS_PER_TASK = 2**20

# Sort key for choosing the canonical document: smallest id first, nulls last.
_RANK_EXPR = "struct(doc_id IS NULL AS is_unnamed, doc_id, text_key)"


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
    shingle size produces one shingle of all its words. ``component_id`` is the smallest id in the row's
    connected component, and ``kept`` is true if it equals the row's own id.

    Null or empty texts have no shingles and never match. Rows that share an id are each evaluated on their own
    text, and duplicate rows are preserved. Null ids sort last. All other columns are dropped.
    """
    component_id = col("first.doc_id")
    is_canonical = component_id.eqNullSafe(col("doc_id")).alias("kept")
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per ``find_near_duplicates`` group, preserving all columns.

    Keeps the row with the smallest id in each group, breaking ties by text hash. Among rows with the same id
    and text, an arbitrary one is kept.
    """
    key_counts = (
        _assign_duplicate_groups(docs, similarity)
        .groupBy(*DOCUMENT_KEY, (expr(_RANK_EXPR) == col("first")).alias("is_first"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~col("is_first") | (col("count") > 1)).drop("count")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumns(document_key())
        repeated_canonical_keys = duplicate_keys.filter("is_first")
        deduped_df = join_materialized(
            keyed_df, duplicate_keys, DOCUMENT_KEY, "left_anti"
        )
        if not repeated_canonical_keys.isEmpty():
            deduped_df = deduped_df.unionByName(
                join_materialized(
                    keyed_df, repeated_canonical_keys, DOCUMENT_KEY, "left_semi"
                ).dropDuplicates(DOCUMENT_KEY)
            )
        return deduped_df.drop(*DOCUMENT_KEY)

    return annotate(docs, deduplicate)


def _assign_duplicate_groups(docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return each row's id, key, ``n_shingles`` and ``first``, the sort key of its group's canonical document."""
    configure_workers(docs.sparkSession)
    texts = select_id_and_text(docs).withColumns(document_key())
    with workspace(docs.sparkSession) as work_dir:
        signatures = texts.mapInArrow(
            lambda batches: _compute_band_keys(batches, similarity),
            "doc_id long, id_key long, text_key long, n_shingles long, digest binary, bands array<long>",
        )
        # Give empty shingle sets a per-document digest so they are not grouped together.
        fallback_digest = unhex(md5(concat_ws(" ", *DOCUMENT_KEY)))
        digest = when(col("n_shingles") > 0, col("digest")).otherwise(fallback_digest)
        signatures = materialize(
            signatures.withColumns(
                {"digest": digest, "node": monotonically_increasing_id()}
            ),
            work_dir,
        )
        exact_groups = signatures.groupBy("digest").agg(
            F.min("node").alias("node"), F.min(expr(_RANK_EXPR)).alias("first")
        )
        exact_groups = materialize(exact_groups, work_dir)

        nodes = join_materialized(
            signatures, exact_groups.select("node"), "node", "left_semi"
        )
        members = materialize(
            _build_candidate_neighbourhoods(nodes, work_dir), work_dir
        )
        shingle_sets = materialize(
            _build_shingle_sets(texts, signatures, members, similarity, work_dir),
            work_dir,
        )
        roots = _cluster_candidates(members, shingle_sets, similarity, work_dir)

        exact_groups = join_materialized(
            exact_groups, roots, "node", "left"
        ).withColumn("root", coalesce("root", "node"))
        canonical_df = lookup_join(
            exact_groups.drop("first"),
            exact_groups.groupBy("root").agg(F.min("first").alias("first")),
            "root",
        )
        canonical_df = materialize(canonical_df.select("digest", "first"), work_dir)
        return materialize(
            join_materialized(
                signatures.drop("bands", "node"), canonical_df, "digest"
            ).drop("digest")
        )


def _build_candidate_neighbourhoods(nodes: DataFrame, work_dir: Folder) -> DataFrame:
    """Group candidates by pivot, returning ``pivot, node, weight, bands, centrality``.

    ``bands`` is a bitmask of the buckets the node shares with that pivot. ``centrality`` is the total size of
    the node's buckets, so among variants of the same text it is highest for the original.
    """
    weight = greatest("n_shingles", lit(MIN_WEIGHT)).alias("weight")
    band_entries = nodes.select(
        "node", weight, posexplode("bands").alias("band", "bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    pivots = materialize(buckets.filter(col("size") > 1), work_dir)
    members = join_materialized(band_entries, pivots, "bucket").groupBy(
        "pivot", "node", "weight"
    )
    members = members.agg(
        bit_or(expr("shiftleft(1L, band)")).alias("bands"),
        F.sum("size").alias("centrality"),
    )
    return members.withColumn(
        "centrality", F.sum("centrality").over(Window.partitionBy("node"))
    )


def _build_shingle_sets(
    texts: DataFrame,
    signatures: DataFrame,
    members: DataFrame,
    similarity: MinHashConfig,
    work_dir: Folder,
) -> DataFrame:
    """Return ``node, shingles, sketch`` for candidates only. Rereading their text is cheaper than storing every set."""
    candidate_keys = materialize(
        signatures.select("node", *DOCUMENT_KEY).join(members, "node", "left_semi"),
        work_dir,
    )
    shingle_sets = join_materialized(texts, candidate_keys, DOCUMENT_KEY).select(
        "node", "text"
    )
    shingle_sets = shingle_sets.mapInArrow(
        lambda batches: _compute_sketches(batches, similarity),
        "node long, shingles binary, sketch binary",
    )
    return shingle_sets.dropDuplicates(["node"])


def _cluster_candidates(
    members: DataFrame, sets: DataFrame, similarity: MinHashConfig, work_dir: Folder
) -> DataFrame:
    """Cluster the candidates, returning ``node, root`` for every node except the smallest in each component."""
    layouts = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / BLOCK_WEIGHT).alias("blocks"),
        max_by("node", "centrality").alias("hub"),
    )
    members = join_materialized(members, materialize(layouts, work_dir), "pivot")
    block_ids = when(
        col("node") == col("hub"), _index_sequence(col("blocks"))
    ).otherwise(array(_assign_block("blocks")))
    intra_block_tiles = members.withColumns(
        {"left": explode(block_ids), "group": col("node"), "side": lit(0)}
    )
    roots = _find_components(
        _verify(intra_block_tiles.withColumn("right", col("left")), sets, similarity),
        work_dir,
    )

    cross_block_tiles = materialize(
        _build_cross_block_tiles(members.filter(col("blocks") > 1), roots, work_dir),
        work_dir,
    )
    if cross_block_tiles.isEmpty():
        return roots
    return _find_components(
        _verify(cross_block_tiles, sets, similarity).unionByName(roots), work_dir
    )


def _build_cross_block_tiles(
    members: DataFrame, roots: DataFrame, work_dir: Folder
) -> DataFrame:
    """Repartition large neighbourhoods so that each non-core member is paired with every other member in one tile.

    Non-core members occupy the first blocks and the core (the largest group) occupies the rest. A tile is a pair
    of blocks, ``left <= right``, where the left block holds non-core members.
    """
    members = materialize(
        join_materialized(members, roots, "node", "left").withColumn(
            "group", coalesce("root", "node")
        ),
        work_dir,
    )
    group_weights = members.groupBy("pivot", "group").agg(
        F.sum("weight").alias("weight")
    )
    layouts = group_weights.groupBy("pivot").agg(
        F.max(struct("weight", "group")).alias("largest"),
        F.sum("weight").alias("total"),
    )
    core_weight = col("largest.weight")
    layouts = layouts.filter(col("total") > core_weight).select(
        "pivot",
        col("largest.group").alias("core"),
        ceil((col("total") - core_weight) / BLOCK_WEIGHT).alias("outer_blocks"),
        ceil(core_weight / BLOCK_WEIGHT).alias("core_blocks"),
    )
    is_core = col("group") == col("core")
    outer_blocks = col("outer_blocks")
    block_id = when(is_core, outer_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("outer_blocks")
    )
    paired_block_ids = _index_sequence(
        when(is_core, outer_blocks).otherwise(outer_blocks + col("core_blocks"))
    )
    tiles = (
        join_materialized(members, materialize(layouts, work_dir), "pivot")
        .withColumn("own", block_id)
        .withColumn("met", explode(paired_block_ids))
    )
    return tiles.select(
        "pivot",
        "node",
        "bands",
        "group",
        least("own", "met").alias("left"),
        greatest("own", "met").alias("right"),
        signum(col("own") - col("met")).cast("int").alias("side"),
    )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("pivot", "node"), col(block_count_col))


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _verify(tiles: DataFrame, sets: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Verify candidate pairs and return a spanning forest of each tile's matches as ``node, root`` edges.

    Two members are compared if they are on opposite sides (or both have ``side`` 0), share a band and are not
    already in the same group.
    """

    def verify_tile(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node").combine_chunks().to_batches()[0]
        nodes, bands, sides = (
            rows[name].to_numpy() for name in ("node", "bands", "side")
        )
        groups = rows["group"].to_numpy().copy()
        shingles, offsets = concat_text_bytes(rows["shingles"])
        tile = Tile(
            similarity,
            shingles.view("<u8"),
            offsets // 8,
            concat_text_bytes(rows["sketch"])[0].view("<u2"),
        )
        edges = []
        for doc_idx in range(len(nodes) - 1):
            is_candidate = (
                (bands & bands[doc_idx] != 0)
                & (sides == -sides[doc_idx])
                & (groups != groups[doc_idx])
            )
            for match_idx in tile.linked(
                doc_idx, doc_idx + np.flatnonzero(is_candidate[doc_idx:])
            ):
                if groups[match_idx] != groups[doc_idx]:
                    groups[groups == groups[match_idx]] = groups[doc_idx]
                    edges.append((nodes[match_idx], nodes[doc_idx]))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
        )

    joined_df = lookup_join(
        tiles.select("pivot", "left", "right", "side", "node", "bands", "group"),
        sets,
        "node",
    )
    return joined_df.groupBy("pivot", "left", "right").applyInArrow(
        verify_tile, "node long, root long"
    )


def _find_components(edges: DataFrame, work_dir: Folder) -> DataFrame:
    edges = materialize(edges, work_dir)
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    return connected_components(
        edges.coalesce(num_partitions).mapInArrow(_compress_edges, edges.schema),
        "node",
        "root",
    )


def _compress_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse each bounded chunk of edges into equivalent star graphs with union-find, to reduce global iterations."""
    edges = (
        edge
        for batch in batches
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist())
    )
    for chunk in batched(edges, LINKS_PER_TASK):
        parents: dict[int, int] = {}
        for edge in chunk:
            min_root, max_root = sorted(_find_root(node, parents) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        yield pa.record_batch(
            {
                "node": list(parents),
                "root": [_find_root(node, parents) for node in parents],
            }
        )


def _find_root(node: int, parents: dict[int, int]) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch], similarity: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches):
        shingles, bounds = similarity.shingles(block["text"])
        sizes = np.diff(bounds)
        keys = similarity.band_keys(shingles, counts_to_offsets(sizes[sizes > 0]))
        yield pa.record_batch(
            {name: block[name] for name in ("doc_id", *DOCUMENT_KEY)}
            | {
                "n_shingles": sizes,
                "digest": [
                    xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(bounds.tolist())
                ],
                "bands": pa.ListArray.from_arrays(
                    counts_to_offsets((sizes > 0) * similarity.bands), keys.ravel()
                ),
            }
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for block in iter_row_blocks(batches):
        shingles, bounds = similarity.shingles(block["text"])
        sketches = [
            sketch.tobytes() for sketch in similarity.sketches(shingles, bounds)
        ]
        yield pa.record_batch(
            {
                "node": block["node"],
                "shingles": to_binary_array(shingles, bounds),
                "sketch": sketches,
            }
        )
