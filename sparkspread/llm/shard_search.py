"""Top-k search over a sharded index, with an exact merge of the per-shard results.

The index is never shuffled. Queries are split into blocks of bounded size, and each block is broadcast to all
shards. The shards are searched in a few waves of increasing size. Each query's k-th best score so far becomes its
minimum score (`floor`) for the next wave, so later shards can prune and return only hits that can improve the result.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.operators.ordering import with_running_count
from sparkspread.runtime import materialize, create_small_dataframe

# Size limit for a broadcast block, which may be exceeded by at most one query.
BLOCK_BYTES = 32 << 20

FIRST_WAVE_PARTITIONS = 6
WAVE_GROWTH = 64

HITS_SCHEMA = "query_id long, id long, score double"

# Takes one index row and a block of queries, and yields the candidate ids and scores for each query in order.
Searcher = Callable[
    [pa.RecordBatch, pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]
]


def _get_top_k_hits(
    searcher: Searcher, shard: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    all_ids, all_scores = [], []
    for min_score, (ids, scores) in zip(
        queries["floor"].to_numpy(), searcher(shard, queries), strict=True
    ):
        ids, scores = ids[scores >= min_score], scores[scores >= min_score]
        top_indices = np.lexsort((ids, -scores))[:k]
        all_ids.append(ids[top_indices])
        all_scores.append(scores[top_indices])
    query_ids = np.repeat(queries["query_id"], [len(ids) for ids in all_ids])
    return pa.record_batch(
        {
            "query_id": query_ids,
            "id": np.concatenate(all_ids),
            "score": np.concatenate(all_scores),
        }
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_wave(
    shards: DataFrame, block: pa.Table, top_hits: DataFrame, searcher: Searcher, k: int
) -> DataFrame:
    """Search `shards`, merge their hits with `top_hits` and return the new top `k` per query."""
    kth_hits = top_hits.filter(F.col("rank") == k).select("query_id", "score").toArrow()
    min_scores = (
        kth_hits["score"]
        .take(pc.index_in(block["query_id"], kth_hits["query_id"]))
        .fill_null(-np.inf)
    )
    (queries,) = block.append_column("floor", min_scores).combine_chunks().to_batches()
    broadcast_queries = shards.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _get_top_k_hits(
                    searcher, batch.slice(row, 1), broadcast_queries.value, k
                )

    merged = materialize(
        _rank_top_k(
            shards.mapInArrow(search_partition, HITS_SCHEMA).union(
                top_hits.drop("rank")
            ),
            k,
        )
    )
    broadcast_queries.destroy()
    return merged


def search_shards(
    shards: DataFrame,
    queries: DataFrame,
    query_bytes: Column,
    searcher: Searcher,
    k: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top `k` hits by `score` for each `query_id`, with a 1-based `rank`. Ties go to the smaller `id`.

    `shards` must be materialized. `queries` has one row per query, and `query_bytes` gives each row's size in bytes.
    """
    sized_queries = materialize(queries.withColumn("bytes", query_bytes.cast("long")))
    with_totals = with_running_count(
        sized_queries, ["query_id"], "bytes", "bytes_so_far"
    )
    query_blocks = materialize(
        with_totals.withColumn("block", F.expr(f"bytes_so_far div {block_bytes}"))
    )
    max_block_id = query_blocks.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0]
    n_partitions = shards.rdd.getNumPartitions()

    empty_hits = _rank_top_k(
        create_small_dataframe(shards.sparkSession, [], HITS_SCHEMA), k
    )
    results = [empty_hits]
    for block_id in range(max_block_id + 1):
        block = (
            query_blocks.filter(F.col("block") == block_id)
            .select(*queries.columns)
            .toArrow()
        )
        top_hits = empty_hits
        start = 0
        end = FIRST_WAVE_PARTITIONS
        while len(block) and start < n_partitions:
            top_hits = _search_wave(
                shards.filter(F.spark_partition_id().between(start, end - 1)),
                block,
                top_hits,
                searcher,
                k,
            )
            start, end = end, end * WAVE_GROWTH
        results.append(top_hits)
    return reduce(DataFrame.union, results).select("query_id", "rank", "id", "score")
