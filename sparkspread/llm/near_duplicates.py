"""Near-duplicate detection using LSH banding of min-max hash signatures, verified against the full shingle sets.

Documents with identical shingle sets are deduplicated first, and the rest are bucketed by band. A bucket's pairs are
never fully enumerated, because a component only needs enough edges to be connected. Instead, buckets are split into
bounded-size tiles, where parity bitmaps prune impossible matches and each component keeps its top candidate pairs.

1. Each document picks one candidate from its own tiles. This connects nearly all of even a very large cluster.
2. Buckets that still contain multiple components are searched exhaustively, raising the per-component candidate
   limit until no candidates are truncated. This ensures that no connection within a bucket is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.llm import minmax_hash
from sparkspread.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    split_by_budget,
    concat_ranges,
)
from sparkspread.llm.components import (
    materialize_compact,
    merge_components,
    with_component,
)
from sparkspread.llm.minmax_hash import (
    SimilaritySettings,
    meets_similarity_threshold,
    difference_lower_bounds,
    compute_shingle_sets,
)
from sparkspread.llm.salting import join_salted, salt_bitmask
from sparkspread.llm.words import CHUNK_BYTES, map_texts, sanitize_text
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.runtime import materialize, get_shuffle_partitions

# Target number of bucket members per block. A tile is a single block or a pair of blocks compared with each other.
BLOCK_MEMBERS = 128
PAIR_BATCH_SIZE = 1 << 19

# Bucket sizes are estimated from a 1-in-N sample of the documents.
SIZE_SAMPLE_STRIDE = 16

# Candidates kept per lane (a salted partition of a component's candidates). Each component has one lane in the
# second round, and the lane count grows by this factor in every later round.
PROPOSALS_PER_LANE = 32

# Pairs whose bitmap difference is below this fraction of the allowed difference rank as equally strong candidates.
_SAFETY_FACTOR = 0.75
_CANDIDATE_SCHEMA = (
    "component long, other_component long, id long, other_id long, doubt double"
)


def _filter_by_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join a wide table to `ids`. A small id set is broadcast, so unmatched rows are never shuffled."""
    return table.join(broadcast_if_small(ids.toDF("id").distinct()), "id", "left_semi")


def _select_top_candidates(
    tiles: pa.RecordBatch, similarity: SimilaritySettings, limit: int
) -> pa.RecordBatch:
    """Return each component's top `limit` candidate pairs with lower-id components, lowest `doubt` first."""
    members = tiles["members"].flatten()
    offsets = lengths_to_offsets(tiles["members"].value_lengths().to_numpy())
    components, ids, blocks, sizes = (
        members.field(name).to_numpy() for name in ("component", "id", "block", "size")
    )
    tile_indices = parent_indices(offsets)
    positions = np.arange(len(members)) - offsets[tile_indices]
    left = np.repeat(np.arange(len(members)), positions)
    right = concat_ranges(offsets[tile_indices], positions)
    max_diffs = similarity.allowed_difference(sizes[left] + sizes[right])
    mask = tiles["one_block"].to_numpy(zero_copy_only=False)[tile_indices][left] | (
        blocks[left] != blocks[right]
    )
    mask &= (components[left] != components[right]) & (
        np.abs(sizes[left] - sizes[right]) <= max_diffs
    )
    left = left[mask]
    right = right[mask]
    max_diffs = max_diffs[mask]

    lower_bounds = difference_lower_bounds(
        members.field("bitmap").to_pylist(), left, right
    )
    diff_ratios = np.maximum(lower_bounds / np.maximum(max_diffs, 1), _SAFETY_FACTOR)
    columns = [components[left], components[right], ids[left], ids[right], diff_ratios]
    names = ["component", "other_component", "id", "other_id", "doubt"]
    candidates = pa.table(columns, names).filter(lower_bounds <= max_diffs)
    ranked = (
        candidates.to_pandas()
        .sort_values(["doubt", "other_component"])
        .drop_duplicates(["id", "other_id"])
    )
    return pa.RecordBatch.from_pandas(
        ranked.groupby("component").head(limit), preserve_index=False
    )


def _generate_candidate_pairs(
    assignments: DataFrame,
    bitmaps: DataFrame,
    similarity: SimilaritySettings,
    limit: int,
) -> DataFrame:
    """Return up to `limit` candidate pairs per component, with their `rank`.

    Each member's `block` is compared with the blocks listed in its `facing` column.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_counts = (
                batch["members"].value_lengths().to_numpy().astype(np.int64) ** 2 // 2
            )
            for tiles in split_by_budget(batch, pair_counts, PAIR_BATCH_SIZE):
                yield _select_top_candidates(tiles, similarity, limit)

    tile_keys = {
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
    }
    exploded = assignments.join(bitmaps, "id").withColumn("facing", F.explode("facing"))
    partitioned = exploded.withColumns(tile_keys).repartition(
        get_shuffle_partitions(assignments.sparkSession), "bucket", *tile_keys
    )
    members = F.sort_array(
        F.collect_list(F.struct("component", "id", "block", "size", "bitmap"))
    )
    tiles = partitioned.groupBy("bucket", *tile_keys).agg(members.alias("members"))
    candidates = (
        tiles.selectExpr("members", "low = high AS one_block")
        .mapInArrow(search_tiles, _CANDIDATE_SCHEMA)
        .distinct()
    )
    # A truncated component always fills at least one lane. Lanes also spread a very large component across tasks.
    lane = F.pmod(F.hash("id", "other_id"), F.lit(max(limit // PROPOSALS_PER_LANE, 1)))
    rank_window = Window.partitionBy("component", lane).orderBy(
        "doubt", "other_component", "id", "other_id"
    )
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return materialize_compact(
        ranked.where(F.col("rank") <= min(limit, PROPOSALS_PER_LANE))
    )[0]


def _confirm(
    proposals: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the component ids of each candidate pair whose texts meet the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = pc.add(
                pc.binary_length(batch["text"]), pc.binary_length(batch["other_text"])
            ).to_numpy()
            for pairs in split_by_budget(batch, pair_bytes, CHUNK_BYTES):
                is_similar = meets_similarity_threshold(
                    pairs["text"], pairs["other_text"], similarity
                )
                yield pairs.select(["component", "other_component"]).filter(is_similar)

    texts = _filter_by_ids(
        texts, proposals.select(F.explode(F.array("id", "other_id")))
    ).dropDuplicates(["id"])
    other_texts = texts.toDF("other_id", "other_text")
    salted_texts = (
        proposals.groupBy("other_id")
        .agg(salt_bitmask("id"))
        .join(other_texts, "other_id")
    )
    pairs = join_salted(proposals.join(texts, "id"), salted_texts, "other_id", "id")
    return pairs.mapInArrow(verify_pairs, "component long, other_component long")


def _block(count: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "id"), count)


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, each assigned to a `block`.

    A sample identifies the large buckets and how many blocks they need, so the bands of all documents are shuffled
    only once and without skew. Sampling affects only the block sizes.
    """
    members = unique_sketches.select("id", F.explode("buckets").alias("bucket"))
    sample_counts = (
        members.where(F.xxhash64("id") % SIZE_SAMPLE_STRIDE == 0)
        .groupBy("bucket")
        .count()
    )
    n_blocks = F.ceil(F.col("count") * SIZE_SAMPLE_STRIDE / BLOCK_MEMBERS)
    large_buckets = sample_counts.select("bucket", n_blocks.alias("n_blocks")).where(
        "n_blocks > 1"
    )
    with_block_counts = members.join(
        broadcast_if_small(large_buckets), "bucket", "left"
    ).fillna({"n_blocks": 1})
    assignments = with_block_counts.withColumn("block", _block(F.col("n_blocks")))
    with_member_counts = assignments.withColumn(
        "n_members", F.count("*").over(Window.partitionBy("bucket", "block"))
    )
    return with_member_counts.where("n_members > 1 OR n_blocks > 1").select(
        "bucket", "id", "block"
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that contain multiple components.

    `main` is the bucket's largest component, `n_main` is its member count, and `n_rest` counts all other members.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), salt_bitmask("id")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("main"),
        F.max("n").alias("n_main"),
        (F.sum("n") - F.max("n")).alias("n_rest"),
        F.bit_or("salts").alias("salts"),
    )
    return materialize_compact(buckets.where("n_rest > 0"))[0]


def _find_outliers(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Find texts with so many unique shingles that they can only match smaller texts, if any.

    Returns each outlier's id as `loner` and the largest shingle set size it could match as `largest_partner`.
    """

    def compute_shingle_lists(chunk: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(chunk, similarity.shingle_words)
        return to_list_array(
            lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    shingle_sets = texts.select(
        "id", map_texts(compute_shingle_lists, "text", "array<long>").alias("shingles")
    )
    shingles = shingle_sets.select(
        "id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.min("size").alias("size")
    )
    unique_counts = doc_frequencies.where("n = 1").groupBy("id", "size").count()
    size = F.col("size").cast("long")
    percent = similarity.percent
    max_overlap = size - F.col("count")
    max_match_size = F.when(
        100 * max_overlap >= percent * size,
        max_overlap * (100 + percent) / percent - size,
    ).otherwise(0)
    return unique_counts.where(max_match_size < size).select(
        F.col("id").alias("loner"), max_match_size.alias("largest_partner")
    )


def _find_unresolved_members(
    members: DataFrame,
    texts: DataFrame,
    bitmaps: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return the members of unresolved buckets, joined with their bucket's statistics.

    Boilerplate shared by many different documents creates hot buckets, so outliers are pruned from those first.
    """
    members, _ = materialize_compact(members.select("bucket", "id", "component"))
    buckets = _find_unresolved_buckets(members)
    hot_buckets = buckets.where(F.col("n_rest") > BLOCK_MEMBERS).select("bucket")
    if not hot_buckets.isEmpty():
        hot_members = members.join(
            broadcast_if_small(hot_buckets), "bucket", "left_semi"
        )
        outliers = broadcast_if_small(
            _find_outliers(_filter_by_ids(texts, hot_members.select("id")), similarity)
        )
        min_sizes = (
            hot_members.join(bitmaps, "id")
            .groupBy("bucket")
            .agg(F.min("size").alias("smallest"))
        )
        with_min_sizes = members.join(broadcast_if_small(min_sizes), "bucket", "left")
        members, _ = materialize_compact(
            with_min_sizes.join(
                outliers,
                F.expr("id = loner AND largest_partner < smallest"),
                "left_anti",
            )
        )
        buckets = _find_unresolved_buckets(members)
    return join_salted(members, buckets, "bucket", "id")


def _filter_buckets_by_components(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that contain any of `components`.

    `is_named` flags the members of those components. All others count as main members.
    """
    target_components = broadcast_if_small(
        components.distinct().withColumn("is_named", F.lit(True))
    )
    flagged = members.join(target_components, "component", "left").fillna(
        {"is_named": False}
    )
    count_exprs = F.count_if("is_named").alias("n_rest"), F.count_if(
        ~F.col("is_named")
    ).alias("n_main")
    return flagged.join(
        broadcast_if_small(
            flagged.groupBy("bucket").agg(*count_exprs).where("n_rest > 0")
        ),
        "bucket",
    )


def _replicate_to_tiles(members: DataFrame, is_main: Column) -> DataFrame:
    """Assign a bucket's `n_main` main members and `n_rest` others so every pair shares a tile, unless both are main."""
    n_rest_blocks = F.ceil(F.col("n_rest") / BLOCK_MEMBERS)
    is_small = F.col("n_main") + F.col("n_rest") <= BLOCK_MEMBERS
    n_main_blocks = F.when(is_small, 0).otherwise(
        F.ceil(F.col("n_main") / BLOCK_MEMBERS)
    )
    in_main_block = is_main & ~is_small
    block = F.when(in_main_block, n_rest_blocks + _block(n_main_blocks)).otherwise(
        _block(n_rest_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main_block, n_rest_blocks).otherwise(n_rest_blocks + n_main_blocks)
        - 1,
    )
    return members.select(
        "bucket", "id", "component", block.alias("block"), paired_blocks.alias("facing")
    )


def _find_connected_components(
    unique_sketches: DataFrame, all_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return connected component labels for the distinct shingle sets."""
    members, _ = materialize_compact(_find_shared_buckets(unique_sketches))
    member_ids = broadcast_if_small(members.select("id").distinct())
    bitmaps = unique_sketches.select("id", "size", "bitmap")
    texts, bitmaps = (
        materialize(df.join(member_ids, "id", "left_semi"))
        for df in (all_texts, bitmaps)
    )
    labels = members.select("id", F.col("id").alias("component")).limit(0)

    initial_assignments = members.withColumns(
        {"component": F.col("id"), "facing": F.array("block")}
    )
    labels = merge_components(
        labels,
        _confirm(
            _generate_candidate_pairs(initial_assignments, bitmaps, similarity, 1),
            texts,
            similarity,
        ),
    )

    unresolved = _find_unresolved_members(
        with_component(members, labels, "id", "component"), texts, bitmaps, similarity
    )
    assignments = _replicate_to_tiles(unresolved, F.col("component") == F.col("main"))
    limit = PROPOSALS_PER_LANE
    while True:
        assignments, _ = materialize_compact(assignments)
        candidates = _generate_candidate_pairs(assignments, bitmaps, similarity, limit)
        if not candidates.isEmpty():
            labels = merge_components(labels, _confirm(candidates, texts, similarity))
        truncated_components = candidates.where(
            F.col("rank") == PROPOSALS_PER_LANE
        ).select("component")
        if truncated_components.isEmpty():
            return labels
        assignments = _replicate_to_tiles(
            _filter_buckets_by_components(assignments, truncated_components),
            ~F.col("is_named"),
        )
        assignments = with_component(assignments, labels, "id", "component")
        limit = limit * PROPOSALS_PER_LANE


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, `n_shingles`, `component_id` and a `kept` flag.

    `component_id` is the smallest id in the connected component, and the document with that id is kept. Null, empty
    and blank texts have no shingles and never match. Rows with a null id never match either; they are kept and have
    a null component. Duplicate rows produce duplicate results, and each id is expected to identify one text. Texts
    are compared in full regardless of length, and other columns are ignored.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    sketch = map_texts(
        partial(minmax_hash.sketch, similarity=similarity),
        "text",
        minmax_hash.SKETCH_TYPE,
    )
    sketches = materialize(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    is_matchable = F.col("id").isNotNull() & (F.col("size") > 0)

    sketch_aggs = [F.first(name).alias(name) for name in ("size", "buckets", "bitmap")]
    by_digest = sketches.where(is_matchable).groupBy("digest")
    unique_sketches = materialize(
        by_digest.agg(F.min("id").alias("id"), salt_bitmask("id"), *sketch_aggs)
    )
    labels = _find_connected_components(unique_sketches, texts, similarity)

    digest_components = with_component(
        unique_sketches.select("digest", "id", "salts"), labels, "id", "component"
    ).drop("id")
    joined = join_salted(
        sketches.select("id", "size", "digest"),
        digest_components,
        "digest",
        "id",
        "left",
    )
    component = F.when(is_matchable, F.col("component")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all their columns and one row per non-null id."""
    components = find_near_duplicates(
        documents, similarity, id_column, text_column
    ).where(F.col(id_column).isNotNull())
    id_stats = components.groupBy(id_column).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_ids = broadcast_if_small(
        id_stats.where("NOT kept OR n_rows > 1").drop("n_rows")
    )
    unaffected_docs = documents.join(affected_ids, id_column, "left_anti")
    repeated_ids = affected_ids.where("kept")
    if repeated_ids.count() == 0:
        return unaffected_docs
    return unaffected_docs.union(
        documents.join(repeated_ids, id_column, "left_semi").dropDuplicates([id_column])
    )
