"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

Rotations learned by iterative quantization (Gong and Lazebnik, 2011) map each vector to a binary code, which is
split into separately indexed substrings (Norouzi et al., 2012). Two codes within a Hamming radius are within a
proportionally smaller radius on at least one substring, so probing each substring at that radius retrieves the
whole Hamming ball. The retrieved vectors are then re-ranked by exact inner product.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Every block is searched
against every shard, and each such pair is a tile.
"""

from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linentrace.llm.batches import ColumnBatch, groups, map_column, map_groups
from linentrace.llm.flat import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    concat_ranges,
    to_binary_array,
)

# Substrings per code and bits per substring, sized so that a shard has a few rows per substring value.
SUBSTRINGS, SUBSTRING_BITS = 12, 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS

_ITQ_ITERATIONS = 30
_NOT_RETRIEVED = CODE_BITS + 1
# Extra candidates in the initial Hamming ball for each neighbour that a shard must find reliably.
_INITIAL_BALL_SIZE = 8
_MAX_TASKS = 100_000


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    miss_rate: float = 0.05,
    sample_rows: int = 10_000,
    shard_rows: int = 16_384,
    block_rows: int = 1_024,
) -> DataFrame:
    """Return the ``k`` nearest ``vectors`` found per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and only rows passing ``filter_valid_vectors`` are used.
    ``score`` is the double-precision inner product, with shorter vectors zero-padded. Ties are broken by the
    smaller id, and a query never matches its own id. Duplicate ids count once, with their best score. Other
    columns are ignored, and the result is empty if either input is empty.

    Each query expands its search radius until the probability of missing a given true neighbour is below roughly
    ``miss_rate``; 0 gives an exact search. The rotations are fitted on at most ``sample_rows`` vectors, but every
    vector is indexed. Each task holds about ``shard_rows`` vectors and ``block_rows`` queries.
    """
    vectors = filter_valid_vectors(vectors)
    queries = filter_valid_vectors(queries)
    combined = vectors.withColumn("asks", F.lit(False)).unionByName(
        queries.withColumn("asks", F.lit(True))
    )
    n_rows, n_queries, dimensions = combined.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("embedding"))
    ).first()
    n_shards = max(1, ceil((n_rows - n_queries) / shard_rows))
    n_blocks = max(1, ceil(n_queries / block_rows))
    sample = _sample_embeddings(vectors, n_rows - n_queries, sample_rows)
    projection = learn_projection(_to_matrix(sample, dimensions or 1))

    shard_id, block_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (n_shards, n_blocks)
    )
    tile_ids = F.when(
        F.col("asks"), F.sequence(block_id * n_shards, (block_id + 1) * n_shards - 1)
    ).otherwise(F.sequence(shard_id, F.lit(n_blocks * n_shards - 1), F.lit(n_shards)))
    encoded = combined.withColumn(
        "code",
        map_column(
            combined,
            F.col("embedding"),
            partial(_encode_binary_codes, projection=projection),
            "binary",
        ),
    )
    tile_results = map_groups(
        encoded.withColumn("tile", F.explode(tile_ids)),
        "tile",
        partial(
            _search_tiles,
            goal=_Goal.of(k, n_shards, miss_rate),
            dimensions=len(projection),
        ),
        "query_id long, vec_ids array<long>, scores array<double>",
        # Tiles are CPU-heavy for their size, so stop Spark from coalescing them into a few tasks.
        partitions=min(2 * n_shards * n_blocks, _MAX_TASKS),
    )
    neighbours = tile_results.select(
        "query_id", F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours (e.g. from ``miss_rate=0``) present in ``retrieved``."""
    join_keys = ["query_id", "vec_id"]
    with_hits = ground_truth.select(join_keys).join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return with_hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def learn_projection(sample: np.ndarray) -> np.ndarray:
    """Fit a projection matrix with one column per code bit, concatenating as many ITQ rotations as needed.

    Each rotation is initialized randomly, then refined by alternately binarizing the rotated sample and solving
    the orthogonal Procrustes problem that aligns the sample with those signs.
    """
    rng = np.random.default_rng(0)
    dimensions = sample.shape[1]
    unit_vectors = sample / _row_norms(sample)[:, None]
    rotations = []
    for _ in range(ceil(CODE_BITS / dimensions)):
        rotation = np.linalg.qr(
            rng.standard_normal((dimensions, min(dimensions, CODE_BITS)))
        )[0]
        for _ in range(_ITQ_ITERATIONS):
            # Regularize towards the previous rotation to determine directions that the sample does not span.
            cross_covariance = (
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + 1e-6 * rotation
            )
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)[:, :CODE_BITS]


class MultiIndex:
    """Multi-index hash tables, one per substring, mapping each substring value to the rows that contain it."""

    def __init__(self, codes: np.ndarray) -> None:
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        self.tables = np.arange(SUBSTRINGS) << SUBSTRING_BITS
        keys = (codes + self.tables).ravel()
        self.rows = np.argsort(keys, kind="stable") // SUBSTRINGS
        self.sizes = np.bincount(keys, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self.starts = lengths_to_offsets(self.sizes)
        # A code within radius r differs on some substring t by at most (r - t) // SUBSTRINGS bits, so the probe
        # that flips b bits of substring t is needed once the radius reaches b * SUBSTRINGS + t.
        table_ids, flip_masks = np.divmod(
            np.arange(len(self.sizes)), 1 << SUBSTRING_BITS
        )
        min_radius = (
            np.bitwise_count(flip_masks).astype(np.int64) * SUBSTRINGS + table_ids
        )
        probe_order = np.argsort(min_radius, kind="stable")
        self.probe_table = table_ids[probe_order]
        self.probe_flips = flip_masks[probe_order]
        self.probes_needed = np.searchsorted(
            min_radius[probe_order], np.arange(CODE_BITS + 1), side="right"
        )


class HammingBall:
    """Incremental range search around a query code, running additional index probes as the radius grows."""

    def __init__(self, index: MultiIndex, code: np.ndarray) -> None:
        self.index, self.code = index, code
        self.probed = 0
        self.distances = np.full(index.words.shape[1], _NOT_RETRIEVED, np.uint8)

    def within(self, radius: int) -> np.ndarray:
        """Return all rows whose code is within Hamming distance ``radius`` of the query code."""
        index = self.index
        new_probes = slice(self.probed, max(self.probed, index.probes_needed[radius]))
        self.probed = new_probes.stop
        keys = (self.code + index.tables).take(
            index.probe_table[new_probes]
        ) ^ index.probe_flips[new_probes]
        is_hit = np.zeros(len(self.distances), bool)
        is_hit[
            index.rows.take(
                concat_ranges(index.starts.take(keys), index.sizes.take(keys))
            )
        ] = True
        new_rows = np.flatnonzero(is_hit & (self.distances == _NOT_RETRIEVED))
        differing_bits = (
            index.words.take(new_rows, axis=1) ^ self.code.view(np.uint64)[:, None]
        )
        self.distances[new_rows] = np.bitwise_count(differing_bits).sum(
            axis=0, dtype=np.uint8
        )
        return np.flatnonzero(self.distances <= radius)


def _sample_embeddings(
    vectors: DataFrame, n_vectors: int, sample_rows: int
) -> pa.Array:
    """Sample at most ``sample_rows`` embeddings by id hash, so that the sample is deterministic across runs."""
    id_hash = F.xxhash64("vec_id", F.lit("sample"))
    sampled = vectors.filter(
        F.pmod(id_hash, F.lit(max(1, n_vectors // sample_rows))) == 0
    )
    return (
        sampled.orderBy(id_hash)
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    values, offsets = flatten_lists(embeddings)
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < np.diff(offsets)[:, None]] = values
    return matrix


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norms of non-zero rows, rescaling first to avoid overflow and underflow when squaring."""
    scale = np.abs(matrix).max(axis=1)
    return scale * np.linalg.norm(matrix / scale[:, None], axis=1)


def _encode_binary_codes(embeddings: pa.Array, projection: np.ndarray) -> pa.Array:
    """Encode each embedding as a binary code, stored as one 16-bit integer per substring."""
    signs = (_to_matrix(embeddings, len(projection)) @ projection > 0).reshape(
        -1, SUBSTRINGS, SUBSTRING_BITS
    )
    codes = (signs << np.arange(SUBSTRING_BITS, dtype=np.uint16)).sum(
        axis=2, dtype=np.uint16
    )
    return to_binary_array(codes, 2 * SUBSTRINGS * np.arange(len(codes) + 1))


def _binomial_bounds(
    trials: int, probabilities: np.ndarray, miss_rate: float
) -> np.ndarray:
    """Return, for each success probability, the binomial quantile exceeded with probability at most ``miss_rate``."""
    pmf = np.eye(1, trials + 1)
    for _ in range(trials):
        pmf = (
            pmf * (1 - probabilities[:, None])
            + np.roll(pmf, 1, axis=1) * probabilities[:, None]
        )
    return np.count_nonzero(
        pmf.cumsum(axis=1)[:, :-1].clip(max=1) <= 1 - miss_rate, axis=1
    )


class _Goal(NamedTuple):
    """Per-shard search parameters.

    A shard returns ``k`` neighbours and must find the top ``depth`` reliably. ``radius_by_degree`` gives the
    Hamming radius required for a neighbour at a given angle to the query.
    """

    k: int
    depth: int
    radius_by_degree: np.ndarray

    @classmethod
    def of(cls, k: int, n_shards: int, miss_rate: float) -> "_Goal":
        """Derive the parameters, assuming uniformly sharded neighbours and P(bit differs) = angle / 180 degrees."""
        (depth,) = _binomial_bounds(k, np.array([1 / n_shards]), miss_rate)
        return cls(
            k,
            max(1, depth),
            _binomial_bounds(CODE_BITS, np.linspace(0, 1, 181), miss_rate),
        )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, in descending score order."""
    for n_candidates in (k, len(ids)):
        min_score = (
            np.partition(scores, -n_candidates)[-n_candidates]
            if n_candidates < len(ids)
            else -np.inf
        )
        order = np.flatnonzero(scores >= min_score)
        order = order[np.lexsort((ids[order], -scores[order]))]
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
        if len(order) == k:
            break
    return ids[order], scores[order]


class _IndexedShard:
    """The vectors of one shard with their index."""

    def __init__(
        self, ids: np.ndarray, matrix: np.ndarray, codes: np.ndarray, goal: _Goal
    ) -> None:
        self.ids = ids
        self.matrix = matrix
        self.norms = np.sort(_row_norms(matrix))
        self.index, self.goal = MultiIndex(codes), goal

    def search(
        self, query_id: int, query: np.ndarray, code: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ids and scores. Scores from an initial Hamming ball determine the final search radius."""
        k, depth, _ = self.goal

        def rerank(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = rows[self.ids[rows] != query_id]
            return _top_k(
                self.ids[rows],
                np.einsum("ij,j->i", self.matrix.take(rows, axis=0), query),
                k,
            )

        ball = HammingBall(self.index, code)
        for radius in (*range(2 * SUBSTRINGS - 1, CODE_BITS, SUBSTRINGS), CODE_BITS):
            rows = ball.within(radius)
            if len(rows) >= min(k + _INITIAL_BALL_SIZE * depth, len(self.ids)):
                break
        ids, scores = rerank(rows)
        required_radius = (
            self._safe_radius(scores[depth - 1] / _row_norms(query[None])[0])
            if len(ids) == k
            else CODE_BITS
        )
        return (
            rerank(ball.within(required_radius))
            if required_radius > radius
            else (ids, scores)
        )

    def _safe_radius(self, reach: float) -> int:
        """Return the Hamming radius covering vectors whose scalar projection onto the query is at least ``reach``."""
        cosine = min(reach / self.norms[0], reach / self.norms[-1])
        return self.goal.radius_by_degree[
            ceil(np.degrees(np.arccos(np.nan_to_num(cosine, nan=-1).clip(-1, 1))))
        ]


def _search_tiles(batch: pa.RecordBatch, goal: _Goal, dimensions: int) -> ColumnBatch:
    results = {"query_id": [], "vec_ids": [], "scores": []}
    for tile in (batch[tile_slice] for tile_slice in groups(batch["tile"])):
        ids, is_query = tile["vec_id"].to_numpy(), tile["asks"].to_numpy(
            zero_copy_only=False
        )
        matrix = _to_matrix(tile["embedding"], dimensions)
        codes = flatten_bytes(tile["code"])[0].view(np.uint16).reshape(-1, SUBSTRINGS)
        shard = _IndexedShard(ids[~is_query], matrix[~is_query], codes[~is_query], goal)
        query_rows = np.flatnonzero(is_query)
        for query_id in np.unique(ids[query_rows]):
            row_results = [
                shard.search(query_id, matrix[row], codes[row])
                for row in query_rows[ids[query_rows] == query_id]
            ]
            top_matches = _top_k(
                *map(np.concatenate, zip(*row_results, strict=True)), goal.k
            )
            for column, value in zip(
                results.values(), (query_id, *top_matches), strict=True
            ):
                column.append(value)
    return results
