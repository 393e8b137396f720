"""Mixing sources to target weights, in fixed-length blocks of tokens, with DataFrame operations alone.

1. Each source's documents are laid end to end in a pseudorandom order and cut into blocks.
2. Every output shard draws how many blocks it gets from each source, from a multinomial distribution.
3. A source's n-th draw is sent through a pseudorandom permutation of its blocks, another one for each epoch.
4. The blocks are joined to the draws by their index.

Only numbers are shuffled for this. A token is a word, unless the caller brings other sizes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.llm.words import WORD_PATTERN
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.runtime import materialize

# A source is laid out in lanes that are summed separately, so that a large one spreads over many tasks.
MIN_BUCKETS = 1_024
ROWS_PER_BUCKET = 100_000

SWAP_ROUNDS = 24

_BEFORE_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class MixSettings:
    """The mix holds `volume` times the corpus's tokens, and no token more than `max_epochs` times."""

    volume: float = 1.5
    max_epochs: int = 2
    block_tokens: int = 2_048
    shard_blocks: int = 4_096
    seed: int = 42


@dataclass(frozen=True)
class Mix:
    """A drawn mix.

    `rows` has each input row as the struct `document`, with its number `row`, its `source` and its `size`.
    `sources` has each source's size and target. `pieces` says that in the block at `slot` of `shard`, from position
    `place` on, stand the `length` tokens of `row` that begin at its token `start`, as a part of `epoch`.
    """

    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Every input row with its `size`, its source's `source_size` and `target`, and the tokens `taken` of it."""
        totals = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        joined = _join_sources(
            self.rows.join(totals, "row", "left"), self.sources
        ).fillna({"taken": 0})
        figures = ["size", "source_size", "target", "taken"]
        return joined.select(*self._own_columns(figures), *figures)

    def documents(self, text_column: str = "text") -> DataFrame:
        """The mix as input rows, each once for every epoch that takes any of it.

        A text that is taken whole is unchanged. Of one that a block's border cuts, the taken words remain.
        """
        stretches = F.sort_array(F.collect_list(F.struct("start", "length")))
        turns = self.pieces.groupBy("row", "epoch").agg(
            stretches["start"].alias("starts"),
            stretches["length"].alias("lengths"),
            F.sum("length").alias("taken"),
        )
        text = F.col("document")[text_column]
        whole = F.col("taken") == F.col("size")
        joined = self.rows.join(broadcast_if_small(turns), "row")
        # The generator keeps the split from being repeated for every stretch.
        spaced_words = F.when(
            ~whole, F.split(F.ltrim(text, F.lit(_WHITE_SPACE)), _BEFORE_WORD)
        )
        split = joined.withColumn("words", F.explode(F.array(spaced_words)))
        kept = F.flatten(
            F.zip_with(
                "starts",
                "lengths",
                lambda start, length: F.slice("words", start + 1, length),
            )
        )
        taken_text = F.when(whole, text).otherwise(
            F.rtrim(F.array_join(kept, ""), F.lit(_WHITE_SPACE))
        )
        return split.select(
            F.col("document").withField(text_column, taken_text).alias("mixed")
        ).select("mixed.*")

    def blocks(self, text_column: str = "text") -> DataFrame:
        """The mix as training blocks: `shard`, `slot`, `source` and the block's words as `tokens`."""
        parts = F.collect_list(F.struct("shard", "slot", "place", "start", "length"))
        wanted = self.rows.join(
            self.pieces.groupBy("row").agg(parts.alias("parts")), "row"
        )
        words = F.regexp_extract_all(
            F.col("document")[text_column], F.lit(WORD_PATTERN), 0
        )
        split = wanted.select("source", "parts", words.alias("words")).select(
            "source", "words", F.inline("parts")
        )
        cut = F.struct(
            "place",
            F.slice("words", F.col("start") + 1, F.col("length")).alias("tokens"),
        )
        in_order = F.sort_array(F.collect_list(cut))
        return split.groupBy("shard", "slot", "source").agg(
            F.flatten(in_order["tokens"]).alias("tokens")
        )

    def _own_columns(self, replaced: list[str]) -> list[Column]:
        names = self.rows.schema["document"].dataType.names
        return [
            F.col("document")[name].alias(name)
            for name in names
            if name.lower() not in replaced
        ]


def word_count(text: Column | str) -> Column:
    """The number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def permuted_index(index: Column, count: Column, key: Column) -> Column:
    """Where the pseudorandom permutation of 0 .. count - 1 that belongs to `key` sends `index`.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no table and suits any count.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), count) - position, count)
        return F.when(
            F.xxhash64(key, step, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return rows.join(
        sources.withColumnRenamed("source", "known"),
        F.col("source").eqNullSafe(F.col("known")),
    )


def _exclusive_running_sum(value: Column | str, window: Window) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _compute_targets(
    sized: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """One row per source. Targets rise with the weights to a common level, but stop at each source's limit.

    With the sources in the order in which they reach their limits, assuming that all before one of them are full
    gives a level that is never too high and once exact. The true level is the largest of these.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = sizes.join(given, F.col("source").eqNullSafe(F.col("weighed")), "left")
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * settings.max_epochs
    filling = Window.orderBy(F.try_divide(limit, weight).asc_nulls_last(), "source")
    everything = Window.partitionBy()
    left_over = settings.volume * F.sum("source_size").over(
        everything
    ) - _exclusive_running_sum(limit, filling)
    level = F.try_divide(
        left_over, F.sum(weight).over(filling.rowsBetween(0, Window.unboundedFollowing))
    )
    target = F.least(
        limit, weight * F.coalesce(F.max("level").over(everything), F.lit(0.0))
    )
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def _with_quotas(targets: DataFrame, length: int) -> DataFrame:
    """Add each source's `goal` in whole tokens, its `n_blocks`, and the `quota` of draws that reaches the goal."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    counted = targets.selectExpr(
        "*",
        "cast(round(target) AS bigint) AS goal",
        f"ceil(source_size / {length}) AS n_blocks",
    )
    quota = F.expr(
        f"if(goal = 0, 0, goal div source_size * n_blocks + ceil(goal % source_size / {length}))"
    )
    numbers = {
        "source_no": F.row_number().over(by_name),
        "first_ticket": _exclusive_running_sum("quota", by_name),
    }
    return counted.withColumn("quota", quota).withColumns(numbers)


def _pack_blocks(sized: DataFrame, sources: DataFrame, length: int) -> DataFrame:
    """One row for each document and block that it reaches into. `offset` is its position within its source."""
    lanes = max(MIN_BUCKETS, sized.count() // ROWS_PER_BUCKET)
    filled = _join_sources(sized.filter("size > 0"), sources)
    laid = filled.select(
        "row", "size", "order", "source_no", F.pmod("order", F.lit(lanes)).alias("lane")
    )
    lane_sizes = laid.groupBy("source_no", "lane").agg(F.sum("size").alias("size"))
    lane_start = _exclusive_running_sum(
        "size", Window.partitionBy("source_no").orderBy("lane")
    )
    starts = lane_sizes.select("source_no", "lane", lane_start.alias("lane_start"))
    within_lane = _exclusive_running_sum(
        "size", Window.partitionBy("source_no", "lane").orderBy("order", "size", "row")
    )
    placed = laid.join(starts, ["source_no", "lane"]).withColumn(
        "offset", F.col("lane_start") + within_lane
    )
    block = F.expr(
        f"explode(sequence(offset div {length}, (offset + size - 1) div {length}))"
    )
    return placed.select("row", "size", "source_no", "offset", block.alias("block"))


def _sample_shard_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """How many blocks each shard gets of each source, and the number of the first of these draws.

    Every place in a shard picks a ticket, with replacement, and a source owns as many tickets as its quota. Chance
    must not move the totals, so draws beyond a quota lapse and a closing shard makes up what is missing.
    """
    n_sources, tickets = sources.agg(
        F.count("*"), F.coalesce(F.sum("quota"), F.lit(0))
    ).first()
    cell = tickets // max(n_sources, 1) + 1
    picks = sources.sparkSession.range(tickets).selectExpr(
        f"id div {settings.shard_blocks} AS shard",
        f"pmod(xxhash64({settings.seed}, id), {max(tickets, 1)}) AS ticket",
    )
    cells = F.expr(
        f"explode(sequence(first_ticket div {cell}, (first_ticket + quota - 1) div {cell}))"
    )
    owned = F.expr(
        f"ticket div {cell} = cell AND ticket - first_ticket BETWEEN 0 AND quota - 1"
    )
    owners = sources.filter("quota > 0").withColumn("cell", cells)
    drawn = picks.join(owners, owned).groupBy("shard", "source_no").count()
    closing = sources.select(
        F.lit(-(-tickets // settings.shard_blocks)), "source_no", "quota"
    )
    first_draw = _exclusive_running_sum(
        "count", Window.partitionBy("source_no").orderBy("shard")
    )
    counts = (
        drawn.union(closing)
        .withColumn("first_draw", first_draw)
        .join(sources, "source_no")
    )
    return counts.withColumn(
        "count", F.least("count", F.col("quota") - F.col("first_draw"))
    ).filter("count > 0")


def _assign_slots(counts: DataFrame, settings: MixSettings) -> DataFrame:
    """The block of every slot, and the stretch from `low` to `high` of its source that it covers.

    A source's short last block ends each epoch, and the very last draw is cut off at the goal.
    """
    length = settings.block_tokens
    draws = counts.withColumn(
        "draw", F.expr("explode(sequence(first_draw, first_draw + count - 1))")
    )
    interleaved = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(settings.seed), "source_no", "draw")
    )
    draws = draws.withColumns(
        {
            "epoch": F.expr("draw div n_blocks"),
            "slot": F.row_number().over(interleaved) - 1,
        }
    )
    turn = F.col("draw") % F.col("n_blocks")
    full_blocks = F.expr(f"source_size div {length}")
    shuffled = permuted_index(
        turn, full_blocks, F.xxhash64(F.lit(settings.seed), "source", "epoch")
    )
    chosen = draws.withColumn(
        "block", F.when(turn < full_blocks, shuffled).otherwise(turn)
    )
    low = F.col("block") * length
    wanted = F.col("goal") - F.col("epoch") * F.col("source_size") - turn * length
    high = low + F.least(wanted, F.lit(length))
    return chosen.select(
        "shard",
        "slot",
        "epoch",
        "source_no",
        "block",
        low.alias("low"),
        high.alias("high"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> Mix:
    """Draw a mix in which every source has its target, rounded to whole tokens. The same input gives the same mix.

    `weights` has the columns source and weight; `size` is each document's number of tokens. The sources share the
    volume by weight, and what one cannot supply within `max_epochs` is shared again among the others.

    Null is a source like any other. A source without a positive weight gives nothing, nor does a document whose
    size is null or 0. Ids only set the order, so rows with null or repeated ids all count. An empty table gives an
    empty mix. Other columns, whatever their names, travel along untouched.
    """
    rows = materialize(
        documents.select(
            F.struct("*").alias("document"),
            F.monotonically_increasing_id().alias("row"),
            F.col(source_column).alias("source"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.xxhash64(F.lit(settings.seed), id_column).alias("order"),
        )
    )
    sized = materialize(rows.drop("document"))
    sources = broadcast_if_small(
        _with_quotas(_compute_targets(sized, weights, settings), settings.block_tokens)
    )
    slots = _assign_slots(_sample_shard_counts(sources, settings), settings)
    joined = _pack_blocks(sized, sources, settings.block_tokens).join(
        slots, ["source_no", "block"]
    )
    first = F.greatest("offset", "low")
    end = F.least(F.col("offset") + F.col("size"), "high")
    extent = {
        "place": first - F.col("low"),
        "start": first - F.col("offset"),
        "length": end - first,
    }
    pieces = (
        joined.withColumns(extent)
        .filter("length > 0")
        .select("shard", "slot", "epoch", "row", *extent)
    )
    return Mix(rows, sources, pieces)
