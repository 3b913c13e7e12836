"""Near-duplicate detection with MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The smallest id in an LSH bucket is its leader, and
all buckets with the same leader form a candidate cluster (``circles``), so every candidate pair shares a cluster.
The first pass compares members with their leader, which merges most of a near-duplicate group in linear time.
The second compares members outside the cluster's largest group with all other members, so no edge is missed.
Both passes work on tiles, each a pair of bounded-size blocks, and a tile skips pairs it has already merged.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linentrace.llm import minhash
from linentrace.llm.batches import ColumnBatch, groups, map_groups, map_rows
from linentrace.llm.documents import (
    DOCUMENT,
    select_comparable_docs,
    select_versioned_docs,
    stash,
    temp_column_name,
    join_doc_results,
)
from linentrace.llm.flat import (
    lengths_to_offsets,
    flatten_bytes,
    factorize,
    to_binary_array,
    to_list_array,
)
from linentrace.operators.components import connected_components
from linentrace.operators.keyed import aggregate_by_key

# Approximate maximum number of shingles per block.
_BLOCK_SHINGLES = 250_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_docs: int = 256,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the group) and a ``kept`` flag to ``docs``.

    Two documents share an edge if their ``minhash.shingle_sets`` have a Jaccard similarity of at least
    ``threshold``, and each group is a connected component. Every edge is verified on the full shingle sets. The
    false negative rate is about 1 in 100,000 for pairs exactly at the threshold and far lower for more similar
    pairs. Each task compares two blocks of about ``block_docs`` documents at a time.

    A document whose text is null or has no words forms its own group. Rows with the same id belong to the same
    group. Rows with a null id have no group and are kept. Existing columns with the output names are overwritten.
    """
    sketch_fn = partial(
        _compute_sketches, shingle_words=shingle_words, threshold=threshold
    )
    schema = "doc_id long, version long, n_shingles long, digest binary, bands array<long>, sketch binary"
    sketches = stash(
        map_rows(select_versioned_docs(docs), sketch_fn, schema), "sketches"
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    min_ids = aggregate_by_key(valid_sketches, ["digest"], F.min("doc_id").alias("low"))
    exact_duplicates = stash(
        valid_sketches.join(min_ids, "digest")
        .filter("doc_id != low")
        .select(*DOCUMENT, "low"),
        "copies",
    )

    clusters = _build_candidate_clusters(
        valid_sketches.join(exact_duplicates, DOCUMENT, "left_anti")
    )
    members = (
        valid_sketches.select(*DOCUMENT, "sketch")
        .join(clusters, DOCUMENT, "left_semi")
        .dropDuplicates(DOCUMENT)
    )
    members = stash(
        select_comparable_docs(docs).join(members, DOCUMENT).dropDuplicates(DOCUMENT),
        "members",
    )
    find_edges = partial(
        _find_duplicate_edges,
        members=members,
        shingle_words=shingle_words,
        threshold=threshold,
        block_docs=block_docs,
    )
    leader_edges = find_edges(
        clusters.withColumns(
            {"group": F.col("doc_id"), "probes": F.col("doc_id") == F.col("leader")}
        )
    )
    edges = leader_edges.unionByName(
        find_edges(_flag_probe_members(clusters, leader_edges))
    )

    roots = connected_components(
        edges.unionByName(
            exact_duplicates.select("low", F.col("doc_id").alias("high"))
        ),
        "low",
        "high",
    )
    shingle_counts = sketches.select(*DOCUMENT, "n_shingles").distinct()
    with_roots = shingle_counts.join(roots, F.col("doc_id") == F.col("node"), "left")
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return join_doc_results(
        docs,
        with_roots.select(
            *shingle_counts.columns, component_id, F.col("root").isNull().alias("kept")
        ),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row per near-duplicate group, plus all rows with a null id, leaving the columns unchanged."""
    duplicate_ids = (
        near_duplicate_groups(docs.select("doc_id", "text"), **options)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    retained_docs = docs.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    is_first_col = temp_column_name(docs)
    flagged_docs = retained_docs.withColumn(
        is_first_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
        == 1,
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(
        flagged_docs.filter(F.col(is_first_col)).drop(is_first_col)
    )


def _compute_sketches(
    batch: pa.RecordBatch, shingle_words: int, threshold: float
) -> ColumnBatch:
    sets = minhash.shingle_sets(batch["text"], shingle_words)
    signatures = minhash.minhash_signatures(sets)
    bands = minhash.lsh_band_keys(signatures, threshold)
    row_offsets = np.arange(len(sets) + 1)
    return {
        "doc_id": batch["doc_id"],
        "version": batch["version"],
        "n_shingles": list(map(len, sets)),
        "digest": list(map(xxhash.xxh3_128_digest, sets)),
        "bands": to_list_array(
            bands.view(np.int64).ravel(), row_offsets * bands.shape[1]
        ),
        "sketch": to_binary_array(
            minhash.odd_sketches(signatures), row_offsets * minhash.SKETCH_BITS // 8
        ),
    }


def _build_candidate_clusters(sketches: DataFrame) -> DataFrame:
    """Pair each document with the ``leader`` of every non-singleton LSH bucket it is in, even if that is itself."""
    doc_bands = sketches.select(
        *DOCUMENT, "n_shingles", F.explode("bands").alias("band")
    )
    buckets = aggregate_by_key(
        doc_bands, ["band"], F.min("doc_id").alias("leader"), F.count("*").alias("n")
    ).filter("n > 1")
    return stash(
        doc_bands.join(buckets, "band")
        .select("leader", *DOCUMENT, "n_shingles")
        .distinct(),
        "circles",
    )


def _flag_probe_members(circles: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each member a ``group`` from ``edges``, and set ``probes`` if it is not the cluster's largest group."""
    assignments = aggregate_by_key(
        edges, ["high"], F.min("low").alias("group")
    ).withColumnRenamed("high", "doc_id")
    with_groups = stash(
        circles.join(assignments, "doc_id", "left").withColumn(
            "group", F.coalesce("group", "doc_id")
        ),
        "groups",
    )
    largest = F.max_by("group", F.struct("count", "group")).alias("largest")
    largest_groups = aggregate_by_key(
        with_groups.groupBy("leader", "group").count(), ["leader"], largest
    )
    return with_groups.join(largest_groups, "leader").withColumn(
        "probes", F.col("group") != F.col("largest")
    )


def _tiles(circles: DataFrame, block_docs: int) -> DataFrame:
    """Replicate each member to every ``tile`` containing its block, flagged as ``left``, ``right`` or both.

    Probe members fill the first blocks of a cluster. Probe blocks are paired with every block in the cluster,
    while non-probe blocks are paired only with probe blocks.
    """
    weight = F.greatest("n_shingles", F.lit(_BLOCK_SHINGLES // block_docs))
    is_probe = F.col("probes")
    n_probe_blocks = F.col("n_probing")
    n_non_probe_blocks = F.col("n_resting")
    block_counts = aggregate_by_key(
        circles,
        ["leader"],
        F.ceil(F.sum(F.when(is_probe, weight).otherwise(0)) / _BLOCK_SHINGLES).alias(
            "n_probing"
        ),
        F.ceil(F.sum(F.when(is_probe, 0).otherwise(weight)) / _BLOCK_SHINGLES).alias(
            "n_resting"
        ),
    )
    doc_hash = F.xxhash64("doc_id")
    block_pairs = circles.join(
        block_counts.filter(n_probe_blocks > 0), "leader"
    ).select(
        "*",
        F.when(is_probe, F.pmod(doc_hash, n_probe_blocks))
        .otherwise(n_probe_blocks + F.pmod(doc_hash, n_non_probe_blocks))
        .alias("own"),
        F.explode(
            F.sequence(
                F.lit(0),
                n_probe_blocks + F.when(is_probe, n_non_probe_blocks).otherwise(0) - 1,
            )
        ).alias("other"),
    )
    own_block = F.col("own")
    other_block = F.col("other")
    tile_id = F.xxhash64(
        "leader", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    return block_pairs.select(
        tile_id.alias("tile"),
        *DOCUMENT,
        "group",
        (own_block <= other_block).alias("left"),
        (own_block >= other_block).alias("right"),
    )


def _find_duplicate_edges(
    circles: DataFrame,
    members: DataFrame,
    shingle_words: int,
    threshold: float,
    block_docs: int,
) -> DataFrame:
    """Return verified (``low``, ``high``) edges connecting each probe member to all similar members of its cluster.

    Tiles are filtered on sketches first, so a text is shuffled only to tiles where it has a candidate match.
    """
    schema = (
        "tile long, doc_id long, version long, group long, left boolean, right boolean"
    )
    tiled_sketches = _tiles(circles, block_docs).join(members.drop("text"), DOCUMENT)
    candidates = map_groups(
        tiled_sketches,
        "tile",
        partial(_filter_candidate_rows, threshold=threshold),
        schema,
    )
    verify_fn = partial(
        _verify_candidates, shingle_words=shingle_words, threshold=threshold
    )
    return stash(
        map_groups(
            candidates.join(members, DOCUMENT), "tile", verify_fn, "low long, high long"
        ),
        "links",
    )


def _iter_candidate_matches(
    batch: pa.RecordBatch, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left row with the right rows of its tile that are in other groups and pass the sketch filter."""
    sketches = flatten_bytes(batch["sketch"])[0].view(np.uint64).reshape(len(batch), -1)
    group_ids, is_left, is_right = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("group", "left", "right")
    )
    min_similarity = minhash.similarity_lower_bound(threshold)
    for tile in groups(batch["tile"]):
        left_rows, right_rows = (
            tile.start + np.flatnonzero(side_mask[tile])
            for side_mask in (is_left, is_right)
        )
        is_candidate = (
            minhash.estimate_similarities(sketches[left_rows], sketches[right_rows])
            >= min_similarity
        )
        is_candidate &= group_ids[left_rows, None] != group_ids[right_rows]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield left_rows[row], right_rows[is_candidate[row]]


def _filter_candidate_rows(batch: pa.RecordBatch, threshold: float) -> ColumnBatch:
    is_candidate = np.zeros(len(batch), bool)
    for row, candidates in _iter_candidate_matches(batch, threshold):
        is_candidate[row] = is_candidate[candidates] = True
    return {name: batch[name].filter(is_candidate) for name in batch.column_names}


def _verify_candidates(
    batch: pa.RecordBatch, shingle_words: int, threshold: float
) -> ColumnBatch:
    """Verify candidates by exact Jaccard similarity and link each group to the smallest group it merges with.

    A group is identified by the id of one of its documents.
    """
    sets = minhash.shingle_sets(batch["text"], shingle_words)
    sizes = np.array(list(map(len, sets)))
    shingle_ids, unique_shingles = factorize(np.concatenate(sets))
    encoded_sets = np.split(
        shingle_ids.astype(np.intp), lengths_to_offsets(sizes)[1:-1]
    )
    threshold_ratio = Fraction(threshold).limit_denominator()
    group_ids = batch["group"].to_numpy().copy()
    shingle_mask = np.zeros(len(unique_shingles), bool)
    for row, sketch_matches in _iter_candidate_matches(batch, threshold):
        candidates = sketch_matches[group_ids[sketch_matches] != group_ids[row]]
        if not len(candidates):
            continue
        shingle_mask[encoded_sets[row]] = True
        hits = shingle_mask.take(
            np.concatenate(
                [encoded_sets[candidate] for candidate in candidates.tolist()]
            )
        )
        shingle_mask[encoded_sets[row]] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            intersection_sizes * threshold_ratio.denominator
            >= (sizes[row] + sizes[candidates] - intersection_sizes)
            * threshold_ratio.numerator
        ]
        if len(matches):
            groups_to_merge = np.append(group_ids[matches], group_ids[row])
            group_ids[np.isin(group_ids, groups_to_merge)] = groups_to_merge.min()
    original_ids, first_rows = np.unique(batch["group"], return_index=True)
    is_merged = group_ids[first_rows] != original_ids
    return {"low": group_ids[first_rows[is_merged]], "high": original_ids[is_merged]}
