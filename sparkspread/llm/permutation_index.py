"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots in a similar order. Each vector is therefore represented by a ranked list of its
nearest pivots (its permutation) and added to each of those pivots' inverted files along with the pivot's position.
A query reads the inverted files of its own nearest pivots to compute Spearman's footrule distance to every vector.
The closest fraction of each shard is then reranked by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.llm.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    lengths_to_offsets,
    concat_ranges,
)
from sparkspread.llm.shard_search import Searcher, search_shards
from sparkspread.runtime import materialize

_SHARD_SCHEMA = "ids array<long>, vectors array<double>, file_offsets array<long>, rows array<int>, positions array<short>"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a permutation index.

    Up to `pivots` distinct vectors are sampled as pivots, and each vector is indexed under `nearest_pivots` of them.
    A search reranks `rerank_share` of each shard (at least `least_reranked` vectors), plus any ties at the cutoff.
    """

    pivots: int = 1_024
    nearest_pivots: int = 128
    shard_rows: int = 4_096
    rerank_share: float = 0.06
    least_reranked: int = 128
    seed: int = 42


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-length pivots and one materialized row per shard, holding its vectors and inverted files."""

    pivots: np.ndarray
    shards: DataFrame
    settings: IndexSettings


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and array_contains returns null for a missing value if any element is null.
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    is_finite = (max_abs < float("inf")) & ~F.array_contains("vector", float("inf"))
    return rows.filter(F.col("id").isNotNull() & is_finite & (max_abs > 0))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, n_nearest: int
) -> np.ndarray:
    """Return the indices of the `n_nearest` closest pivots for each unit vector, nearest first."""
    # Pack the distance (high bits) and pivot index (low bits) into one integer; sorting it is much faster than argsort.
    sort_keys = ((1 - vectors @ pivots.T) * 2**30).astype(np.int64) << 16 | np.arange(
        len(pivots)
    )
    return (np.sort(sort_keys)[:, :n_nearest] & 0xFFFF).astype(np.uint16)


def build_inverted_files(
    permutations: np.ndarray, n_pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of the pivots' inverted files, and the vector row and pivot position of each posting."""
    rows, positions = np.divmod(
        np.argsort(permutations, axis=None, kind="stable"), permutations.shape[1]
    )
    offsets = lengths_to_offsets(np.bincount(permutations.ravel(), minlength=n_pivots))
    return offsets, rows.astype(np.int32), positions.astype(np.int16)


def footrule_distances(
    permutation: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return Spearman's footrule distance from `permutation` to each indexed vector, ranking missing pivots last.

    Two disjoint permutations of length n have distance n (n + 1), and each shared pivot at positions i and j reduces
    it by 2 (n - max(i, j)). Only the inverted files of the pivots in `permutation` therefore need to be read.
    """
    length = len(permutation)
    posting_counts = np.diff(offsets)[permutation]
    postings = concat_ranges(offsets[permutation], posting_counts)
    max_positions = np.maximum(
        positions[postings],
        np.repeat(np.arange(length, dtype=np.int16), posting_counts),
    )
    return length * (length + 1) - 2 * np.bincount(
        rows[postings], length - max_positions, len(rows) // length
    )


def _index_shard(rows: pa.Table, pivots: np.ndarray, n_nearest: int) -> pa.Table:
    vectors = _normalize_vectors(lists_to_matrix(rows["vector"], pivots.shape[1]))
    inverted_files = build_inverted_files(
        nearest_pivots(vectors, pivots, n_nearest), len(pivots)
    )
    columns = [
        matrix_to_lists(values.reshape(1, -1))
        for values in (rows["id"].to_numpy(), vectors, *inverted_files)
    ]
    return pa.table(columns, ["ids", "vectors", "file_offsets", "rows", "positions"])


def build_permutation_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PermutationIndex:
    """Index all valid vectors, sharding by id so that heavily duplicated vectors do not cause skew.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros or has a null or non-finite
    element. Vectors that do not have the most common dimension are also skipped, as their cosine similarity to the
    rest is undefined. Each id is expected to identify one vector, and duplicate rows are indexed once. Other columns
    are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dim)

    hashed = valid_vectors.select(
        F.xxhash64(F.lit(settings.seed), "vector").alias("key"), "vector"
    )
    pivot_keys = F.broadcast(
        hashed.select("key").distinct().orderBy("key").limit(settings.pivots)
    )
    sample = (
        hashed.join(pivot_keys, "key").dropDuplicates(["key"]).toArrow().sort_by("key")
    )
    pivots = _normalize_vectors(lists_to_matrix(sample["vector"], dim))

    n_shards = n_vectors // settings.shard_rows + 1
    sharded = valid_vectors.withColumn(
        "shard", F.pmod(F.hash("id"), F.lit(n_shards))
    ).repartitionById(n_shards, "shard")
    by_shard = sharded.dropDuplicates(["shard", "id"]).groupBy("shard")
    shards = by_shard.applyInArrow(
        lambda rows: _index_shard(rows, pivots, settings.nearest_pivots), _SHARD_SCHEMA
    )
    return PermutationIndex(pivots, materialize(shards), settings)


def _search_shard(
    shard: pa.RecordBatch,
    queries: pa.RecordBatch,
    pivots: np.ndarray,
    settings: IndexSettings,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, vectors, *inverted_files = (
        column.flatten().to_numpy() for column in shard.columns
    )
    vectors = vectors.reshape(len(ids), -1)
    query_vectors = _normalize_vectors(
        lists_to_matrix(queries["vector"], pivots.shape[1])
    )
    cutoff = min(
        max(int(len(ids) * settings.rerank_share), settings.least_reranked, k),
        len(ids) - 1,
    )
    for query_id, query in zip(queries["query_id"].to_numpy(), query_vectors):
        distances = footrule_distances(
            nearest_pivots(query[None], pivots, settings.nearest_pivots)[0],
            *inverted_files,
        )
        candidates = np.flatnonzero(
            (distances <= np.partition(distances, cutoff)[cutoff]) & (ids != query_id)
        )
        yield ids[candidates], (vectors[candidates] * query).sum(axis=1)


def _scan_shard(
    shard: pa.RecordBatch, queries: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = shard["ids"].flatten().to_numpy()
    vectors = shard["vectors"].flatten().to_numpy().reshape(len(ids), -1)
    query_vectors = _normalize_vectors(
        lists_to_matrix(queries["vector"], vectors.shape[1])
    )
    for query_id, query in zip(queries["query_id"].to_numpy(), query_vectors):
        yield ids[ids != query_id], (vectors * query).sum(axis=1)[ids != query_id]


def _search(
    index: PermutationIndex, queries: DataFrame, searcher: Searcher, k: int
) -> DataFrame:
    dim = index.pivots.shape[1]
    valid_queries = (
        queries.filter(F.size("vector") == dim)
        .dropDuplicates(["id"])
        .withColumnRenamed("id", "query_id")
    )
    return search_shards(index.shards, valid_queries, F.lit(8 * (dim + 3)), searcher, k)


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `id` and cosine `score`.

    A query's own id is excluded, and ties go to the smaller id. If there are fewer than `k` other vectors, all are
    returned. Queries that would be invalid for indexing return no rows, and duplicate queries are answered once.
    """
    searcher = partial(_search_shard, pivots=index.pivots, settings=index.settings, k=k)
    return _search(
        index, _filter_valid_vectors(queries, id_column, vector_column), searcher, k
    )


def measure_recall(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the index's recall@k, measured against an exact brute-force search."""
    exact = _search(
        index, _filter_valid_vectors(queries, id_column, vector_column), _scan_shard, k
    )
    missed = exact.join(
        nearest_neighbours(index, queries, k, id_column, vector_column),
        ["query_id", "id"],
        "left_anti",
    )
    return 1 - missed.count() / max(exact.count(), 1)
