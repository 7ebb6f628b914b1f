"""Approximate maximum inner product search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are clustered into inverted lists by direction and norm. A query probes the lists likely to give the highest
scores: those aligned with it and those with large norms. Within a list, the unit vectors are randomly rotated and
stored in column blocks. After rotation, the leading columns of a difference vector are an unbiased sample of all its
columns, so a hypothesis test after each block prunes candidates that are too distant to reach the top k. Candidates
that pass every block are scored exactly using the original vectors.

Lists are packed into task-sized *shards*, and a large list may span many. The queries routed to a shard are split into
batches of bounded size (*lanes*), and the shard is replicated once per lane.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from presstrace.llm.arrays import ArrowArray, to_contiguous_array, find_run_offsets
from presstrace.llm.frames import MOST_TASKS, materialize
from presstrace.operators.joins import LookupTable

log = logging.getLogger(__name__)

SAMPLE_VALUES = 1 << 24
SHARD_VALUES = 1 << 22

_SAMPLE_PER_LIST = 32
_COLUMN_BLOCK = 16
_TILE_SIZE = 512
_LANE_QUERIES = 8192
_TOLERANCE = 1e-9
# A list's best match for a query scores about this many standard deviations above the list's mean.
_OPTIMISM_FACTOR = 3
# Lower bound on a list's max norm relative to the global max, so one outlier cannot obscure the ranking of the others.
_LEAST_REACH = 1e-6
_CANDIDATE_SCHEMA = "query long, query_id long, id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: valid vectors as ``rows`` of ``id``, ``vector`` and ``list``, plus list sizes.

    Each row of ``outlooks`` holds the affine weights, bias last, that map a query's direction to one list's affinity.
    """

    rows: DataFrame
    outlooks: np.ndarray
    sizes: np.ndarray
    seed: int

    @property
    def width(self) -> int:
        """The maximum dimension of the indexed vectors."""
        return self.outlooks.shape[1] - 1

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new path, so that later jobs can search it without rebuilding it."""
        self.rows.write.parquet(f"{path}/rows")
        # Write the list metadata last, so that an interrupted save cannot be loaded.
        metadata = self.outlooks.astype("<f8").tobytes(), self.sizes.tolist(), self.seed
        schema = "outlooks binary, sizes array<bigint>, seed bigint"
        self.rows.sparkSession.createDataFrame([metadata], schema).write.parquet(
            f"{path}/lists"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by :meth:`save`."""
        weights, sizes, seed = spark.read.parquet(f"{path}/lists").first()
        rows = spark.read.parquet(f"{path}/rows")
        return cls(
            rows,
            np.frombuffer(weights, "<f8").reshape(len(sizes), -1),
            np.array(sizes, np.int64),
            seed,
        )


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_values: int = SAMPLE_VALUES,
    seed: int = 0,
) -> VectorIndex:
    """Build an index that assigns each of the n valid vectors to one of about sqrt(n) inverted lists.

    Centroids are fitted by k-means on a sample of 32 vectors per list and at most ``sample_values`` values in total,
    which also bounds the broadcast size. Rows are skipped if their id is null, or if their vector is null, empty or all
    zeros, or contains a null, NaN or infinity. Shorter vectors are zero-padded. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    total, width = valid_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_lists = max(
        1,
        min(
            math.isqrt(total),
            min(total // 2, sample_values // width) // _SAMPLE_PER_LIST,
        ),
    )
    sample = _sample_by_hash(valid_df, total, n_lists * _SAMPLE_PER_LIST)
    points = _points(sample["vector"], width) if len(sample) else np.eye(1, width + 1)
    centroids = _fit_centroids(points, n_lists)
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("list int, level double")
    def assign_list(batch: pa.Array) -> pa.Array:
        tiles = (
            _points(batch[start : start + _TILE_SIZE], width)
            for start in range(0, len(batch), _TILE_SIZE)
        )
        assignments = [
            (_assign_to_centroids(tile, centroids_bc.value), tile[:, -1].copy())
            for tile in tiles
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate(column) for column in zip(*assignments)], ["list", "level"]
        )

    rows = materialize(
        valid_df.withColumn("place", assign_list("vector")).select(
            "id", "vector", "place.*"
        )
    )
    list_ids, counts, log_norms = map(
        np.asarray,
        rows.groupBy("list").agg(F.count("*"), F.max("level")).toArrow().columns,
    )
    sizes = np.zeros(len(centroids), np.int64)
    scales = np.zeros(len(centroids))
    sizes[list_ids], scales[list_ids] = counts, np.maximum(
        np.exp(log_norms - log_norms.max(initial=-np.inf)), _LEAST_REACH
    )
    return VectorIndex(
        rows.drop("level"),
        scales[:, None] * _fit_affinity_weights(points, centroids),
        sizes,
        seed,
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    significance: float = 0.002,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, the neighbour's id and its ``score``.

    The score is the inner product of the original vectors in double precision; ties go to the smaller id.
    :func:`tune_probe_count` picks how many lists to probe for ``recall``; more are probed if they hold too few vectors.
    ``significance`` is the probability that a single test wrongly prunes a borderline top-k candidate.

    Rows with the query's own id are excluded. Queries are validated by the same rules as indexed vectors. Duplicate
    rows are separate candidates, and duplicate queries each get their own results. If there are fewer than ``k``
    candidates, all are returned; with no queries or no candidates the result is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall must lie in (0, 1]")
    sc = queries.sparkSession.sparkContext
    duplicate_ids = materialize(
        index.rows.groupBy("id").agg(F.count("*").alias("own")).filter(F.col("own") > 1)
    )
    valid_df = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .join(duplicate_ids, "id", "left")
        .fillna(1, "own")
    )
    keyed_queries = materialize(
        valid_df.withColumn("query", F.monotonically_increasing_id())
    )
    n_probes = tune_probe_count(index, keyed_queries, k, recall)

    # Lists are laid out consecutively, and each range of ``shard_rows`` positions forms one shard.
    sizes = index.sizes
    seed = index.seed
    total = int(index.sizes.sum())
    shard_rows = max(
        1, min(shard_values // index.width, -(-total // sc.defaultParallelism))
    )
    weights_bc = sc.broadcast(index.outlooks)

    @F.arrow_udf("long")
    def assign_shard(lists: pa.Array, hashes: pa.Array) -> pa.Array:
        list_ids = lists.to_numpy()
        return pa.array(
            (sizes.cumsum()[list_ids] - 1 - hashes.to_numpy() % sizes[list_ids])
            // shard_rows
        )

    @F.arrow_udf("floor double, shards array<long>")
    def route(vectors: pa.Array, n_excluded: pa.Array) -> pa.Array:
        tiles = [
            slice(start, start + _TILE_SIZE)
            for start in range(0, len(vectors), _TILE_SIZE)
        ]
        batches = (
            (
                _compute_affinities(vectors[tile], weights_bc.value),
                n_excluded[tile].to_numpy() + k,
            )
            for tile in tiles
        )
        return pa.concat_arrays(
            [
                _route_queries(affinity, min_rows, sizes, n_probes, shard_rows)
                for affinity, min_rows in batches
            ]
        )

    def search(shard: pa.Table, lane_queries: pa.Table) -> pa.Table:
        return _TopKSearch(
            lane_queries, weights_bc.value, seed, k, significance
        ).through(shard)

    routed = materialize(keyed_queries.withColumn("route", route("vector", "own")))
    shard_queries = routed.select(
        "query",
        F.col("id").alias("query_id"),
        F.col("vector").alias("asked"),
        "route.floor",
        F.explode("route.shards").alias("shard"),
    )
    lanes = LookupTable(
        shard_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / _LANE_QUERIES).alias("lanes")
        ),
        ["shard"],
    )
    n_partitions = min(
        2 * (lanes.table.agg(F.sum("lanes")).first()[0] or 1), MOST_TASKS
    )

    def group_by_lane(df: DataFrame, salt_col: str, lane: Column) -> GroupedData:
        assigned = (
            lanes.attach(df, spread=[salt_col]).withColumn("lane", lane).drop("lanes")
        )
        return assigned.repartition(n_partitions, "shard", "lane").groupBy(
            "shard", "lane"
        )

    hashed = index.rows.withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    all_lanes = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    shards = group_by_lane(
        hashed.withColumn("shard", assign_shard("list", "draw")), "draw", all_lanes
    )
    candidates = shards.cogroup(
        group_by_lane(shard_queries, "query", F.pmod(F.xxhash64("query"), "lanes"))
    ).applyInArrow(search, _CANDIDATE_SCHEMA)
    return _select_top_k(candidates, k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


def tune_probe_count(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    trial_queries: int = 256,
) -> int:
    """Return the minimum number of lists to probe to reach ``recall`` for queries with ``id`` and ``vector`` columns.

    The ground truth comes from a brute-force search over all vectors for a sample of ``trial_queries`` queries.
    """
    sample = _sample_by_hash(
        queries.select("id", "vector"), queries.count(), trial_queries
    )
    width = index.width
    query_ids = sample["id"].to_numpy()
    query_matrix = _to_padded_matrix(sample["vector"], width)
    affinity = _compute_affinities(sample["vector"], index.outlooks)
    probe_order = np.argsort(np.argsort(-affinity, axis=1, kind="stable"), axis=1)

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = query_matrix @ _to_padded_matrix(batch["vector"], width).T
            scores[query_ids[:, None] == batch["id"].to_numpy()] = -np.inf
            top = np.argpartition(-scores, min(k, len(batch)) - 1, axis=1)[:, :k]
            query, position = np.nonzero(
                np.take_along_axis(scores, top, axis=1) > -np.inf
            )
            rows = top[query, position]
            matches = batch.select(["id", "list"]).take(rows)
            yield matches.append_column("query", pa.array(query)).append_column(
                "score", pa.array(scores[query, rows])
            )

    ground_truth = _select_top_k(
        index.rows.mapInArrow(
            brute_force, "id long, list int, query long, score double"
        ),
        k,
    ).toArrow()
    probe_ranks = (
        np.sort(
            probe_order[
                ground_truth["query"].to_numpy(), ground_truth["list"].to_numpy()
            ]
        )
        + 1
    )
    if not len(probe_ranks):
        return 1
    n_probes = int(probe_ranks[math.ceil(recall * len(probe_ranks)) - 1])
    log.info(
        "%d of %d lists hold %.3f of the true neighbours",
        n_probes,
        len(index.sizes),
        np.mean(probe_ranks <= n_probes),
    )
    return n_probes


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    # Spark orders NaN above infinity, and array_contains returns null if the value is absent and the array has a null.
    has_no_nulls = F.array_contains("vector", float("inf")).isNotNull()
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return vectors.filter(
        F.col("id").isNotNull()
        & has_no_nulls
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    )


def _sample_by_hash(df: DataFrame, total: int, size: int) -> pa.Table:
    """Sample at most ``size`` distinct rows, selected and ordered by a hash of their content."""
    hashed = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("id", "vector"), 1))
    oversampled = hashed.filter(
        F.col("draw") <= 2.0**63 * (2 * size + 64) / max(total, 1)
    ).dropDuplicates(["draw"])
    return oversampled.orderBy("draw").limit(size).toArrow()


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_padded_matrix(vectors: ArrowArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix. Components beyond ``width`` affect no score and are dropped."""
    vectors = to_contiguous_array(vectors)
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _normalise_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and L2 norms, rescaling first to avoid overflow and underflow when squaring."""
    scale = np.maximum(np.abs(matrix).max(axis=1, initial=0), np.finfo(float).tiny)
    norms = np.maximum(np.linalg.norm(matrix / scale[:, None], axis=1), 1)
    return matrix / scale[:, None] / norms[:, None], norms * scale


def _points(vectors: ArrowArray, width: int) -> np.ndarray:
    """Return the clustering features: each unit vector followed by its log norm (the ``level`` column)."""
    units, norms = _normalise_vectors(_to_padded_matrix(vectors, width))
    return np.column_stack((units, np.log(np.minimum(norms, np.finfo(float).max))))


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    tiles = (
        points[i : i + _TILE_SIZE] @ centroids.T - half_sq_norms
        for i in range(0, len(points), _TILE_SIZE)
    )
    return np.concatenate([tile.argmax(axis=1) for tile in tiles], dtype=np.int32)


def _fit_centroids(
    points: np.ndarray, n_lists: int, n_iterations: int = 12
) -> np.ndarray:
    """Run k-means with directions kept at unit norm, initialised from the first points of a shuffled sample."""
    centroids = points[:n_lists]
    for _ in range(n_iterations):
        labels = _assign_to_centroids(points, centroids)
        sums = 1e-6 * centroids
        np.add.at(sums, labels, points)
        log_norms = sums[:, -1] / (np.bincount(labels, minlength=len(centroids)) + 1e-6)
        centroids = np.column_stack((_normalise_vectors(sums[:, :-1])[0], log_norms))
    return centroids


def _fit_affinity_weights(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Scale centroid directions by the mean cosine similarity, and add a bias for residuals that may favour a query."""
    directions = centroids[:, :-1]
    mean_cosine = np.clip(
        np.einsum(
            "ij,ij->i",
            points[:, :-1],
            directions[_assign_to_centroids(points, centroids)],
        ).mean(),
        0,
        1,
    )
    residual_std = math.sqrt((1 - mean_cosine**2) / directions.shape[1])
    return np.column_stack(
        (
            mean_cosine * directions,
            np.full(len(centroids), _OPTIMISM_FACTOR * residual_std),
        )
    )


def _compute_unit_affinities(units: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return units @ weights[:, :-1].T + weights[:, -1]


def _compute_affinities(vectors: ArrowArray, weights: np.ndarray) -> np.ndarray:
    return _compute_unit_affinities(
        _normalise_vectors(_to_padded_matrix(vectors, weights.shape[1] - 1))[0], weights
    )


def _route_queries(
    affinity: np.ndarray,
    min_rows: np.ndarray,
    sizes: np.ndarray,
    n_probes: int,
    shard_rows: int,
) -> pa.Array:
    """Return, for each query, the minimum affinity of its probed lists and the shards that hold those lists."""
    order = np.argsort(-affinity, axis=1, kind="stable")
    last_probe = np.clip(
        (sizes[order].cumsum(axis=1) < min_rows[:, None]).sum(axis=1),
        n_probes - 1,
        len(sizes) - 1,
    )
    row_idx = np.arange(len(affinity))
    min_affinity = affinity[row_idx, order[row_idx, last_probe]] - _TOLERANCE
    query, probed = np.nonzero((affinity >= min_affinity[:, None]) & (sizes > 0))
    first_shard = (sizes.cumsum() - sizes) // shard_rows
    last_shard = (sizes.cumsum() - 1) // shard_rows
    spans = (last_shard - first_shard + 1)[probed]
    query = query.repeat(spans)
    shards = (last_shard[probed] + 1 - spans.cumsum()).repeat(spans) + np.arange(
        spans.sum()
    )
    distinct_idx = find_run_offsets(query, shards)[:-1]
    per_query = pa.ListArray.from_arrays(
        np.searchsorted(query[distinct_idx], np.arange(len(affinity) + 1)),
        shards[distinct_idx],
    )
    return pa.StructArray.from_arrays([min_affinity, per_query], ["floor", "shards"])


class _VectorBatch:
    """A batch of vectors: original ``columns``, norms (``lengths``) and rotated unit vectors in column ``blocks``."""

    def __init__(self, vectors: ArrowArray, rotation: np.ndarray):
        matrix = _to_padded_matrix(vectors, len(rotation))
        self.columns = np.ascontiguousarray(matrix.T)
        self.units, self.lengths = _normalise_vectors(matrix)
        starts = range(0, len(rotation), _COLUMN_BLOCK)
        self.blocks = [
            self.units @ rotation[:, start : start + _COLUMN_BLOCK] for start in starts
        ]


class _TopKSearch:
    """Tracks the running top ``k`` candidates for each query in a lane."""

    def __init__(
        self,
        queries: pa.Table,
        weights: np.ndarray,
        seed: int,
        k: int,
        significance: float,
    ):
        width = weights.shape[1] - 1
        self._rotation = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((width, width))
        )[0]
        self._visitors = queries
        self._outlooks = weights
        self._k = k
        self._queries = _VectorBatch(queries["asked"], self._rotation)
        self._query_ids = queries["query_id"].to_numpy()
        self._scores = np.full((len(queries), k), -np.inf)
        self._ids = np.zeros((len(queries), k), np.int64)
        # The fraction of a squared distance in the leading columns follows a beta distribution. Compute its upper
        # quantile after each block using the normal approximation.
        fraction = (
            np.minimum(
                np.arange(_COLUMN_BLOCK, width + _COLUMN_BLOCK, _COLUMN_BLOCK), width
            )
            / width
        )
        std = np.sqrt(fraction * (1 - fraction) / (width / 2 + 1))
        self._plausible = np.minimum(
            fraction + NormalDist().inv_cdf(1 - significance) * std, 1
        )

    def through(self, shard: pa.Table) -> pa.Table:
        """Search a shard's lists. Each query scans its highest-affinity list first, to tighten pruning in the rest."""
        if len(shard) and len(self._visitors):
            shard = shard.sort_by([("list", "ascending"), ("id", "ascending")])
            list_ids = shard["list"].to_numpy()
            ids = shard["id"].to_numpy()
            vectors = _VectorBatch(shard["vector"], self._rotation)
            offsets = find_run_offsets(list_ids)
            affinity = _compute_unit_affinities(
                self._queries.units, self._outlooks[list_ids[offsets[:-1]]]
            )
            is_probed = affinity >= self._visitors["floor"].to_numpy()[:, None]
            is_nearest = affinity == affinity.max(axis=1, keepdims=True)
            for probe_mask in (is_probed & is_nearest, is_probed & ~is_nearest):
                for query_mask, (start, stop) in zip(probe_mask.T, pairwise(offsets)):
                    query_idx = np.flatnonzero(query_mask)
                    for row_start in range(start, stop, _TILE_SIZE):
                        for i in range(0, len(query_idx), _TILE_SIZE):
                            self._scan(
                                query_idx[i : i + _TILE_SIZE],
                                vectors,
                                np.arange(row_start, min(row_start + _TILE_SIZE, stop)),
                                ids,
                            )
        query, rank = np.nonzero(self._scores > -np.inf)
        matches = self._visitors.select(["query", "query_id"]).take(query)
        return matches.append_column("id", [self._ids[query, rank]]).append_column(
            "score", [self._scores[query, rank]]
        )

    def _scan(
        self,
        query_idx: np.ndarray,
        vectors: _VectorBatch,
        row_idx: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        # Unit vectors at squared distance d have inner product 1 - d / 2, so the k-th score gives a pruning radius.
        norm_products = np.maximum(
            np.outer(self._queries.lengths[query_idx], vectors.lengths[row_idx]),
            np.finfo(float).tiny,
        )
        radius = 2 - 2 * self._scores[query_idx, -1:] / norm_products + _TOLERANCE
        distance = np.zeros(radius.shape)
        is_candidate = self._query_ids[query_idx, None] != ids[row_idx]
        for query_block, row_block, quantile in zip(
            self._queries.blocks, vectors.blocks, self._plausible
        ):
            query_block = query_block[query_idx]
            row_block = row_block[row_idx]
            if np.count_nonzero(is_candidate) > is_candidate.size // 32:
                distance += (
                    (query_block**2).sum(axis=1)[:, None]
                    + (row_block**2).sum(axis=1)
                    - 2 * query_block @ row_block.T
                )
            else:
                query, row = np.nonzero(is_candidate)
                distance[query, row] += (
                    (query_block[query] - row_block[row]) ** 2
                ).sum(axis=1)
            is_candidate &= distance <= quantile * radius
            if not is_candidate.any():
                return
        if np.count_nonzero(is_candidate, axis=1).max() > self._k:
            estimate = np.where(
                is_candidate, norm_products * (1 - distance / 2), -np.inf
            )
            error = _TOLERANCE * norm_products
            is_candidate &= (
                estimate + error
                >= np.partition(estimate - error, -self._k, axis=1)[:, [-self._k]]
            )
        query, row = np.nonzero(is_candidate)
        query, row = query_idx[query], row_idx[row]
        # Sum in component order so that identical vectors get identical scores, wherever they are stored.
        self._offer(
            query,
            ids[row],
            sum(
                a[query] * b[row]
                for a, b in zip(self._queries.columns, vectors.columns)
            ),
        )

    def _offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_queries = np.unique(query)
        query = np.concatenate((query, updated_queries.repeat(self._k)))
        ids = np.concatenate((ids, self._ids[updated_queries].ravel()))
        scores = np.concatenate((scores, self._scores[updated_queries].ravel()))
        order = np.lexsort((ids, -scores, query))
        top_k = order[
            np.searchsorted(query[order], updated_queries)[:, None] + np.arange(self._k)
        ]
        self._ids[updated_queries], self._scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )
