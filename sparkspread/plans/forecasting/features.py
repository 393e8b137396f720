"""Feature engineering and train/test splits for plant-month data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.operators.ordering import (
    WINDOW_ROWS,
    max_group_size,
    with_previous_row,
)
from sparkspread.operators.sampling import (
    ROW_ID,
    assign_contiguous_folds,
    mark_test_rows,
    stable_sample,
    split_train_test,
)
from sparkspread.operators.scaling import ScalingStats, measure_scales, standardise
from sparkspread.plans.exploration.frames import TABLE_ORDER, read_plant_totals
from sparkspread.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    create_small_dataframe,
)
from sparkspread.sources.outputs import OutputFolder, require_equal
from sparkspread.sources.tables import read_table
from sparkspread.study import PLANT_MONTH_KEYS, TECHNOLOGIES

TECHNOLOGY_FLAGS = tuple(f"is_{technology.lower()}" for technology in TECHNOLOGIES)
ENGINEERED_FEATURES = (
    "power",
    "version_y",
    "version_m",
    "month_no",
    *TECHNOLOGY_FLAGS,
    "t1",
)
CONTINUOUS_FEATURES = ("power", "t1")

# Number of distinct months representable as yyyyMM.
MAX_MONTHS = 120_000

_ROUND_TRIP_TOLERANCE = 1e-9


def drop_refunds(totals_df: DataFrame) -> DataFrame:
    """Drop plant-months with a net refund (positive cost) and select the keys, `power` and `cost`."""
    keys = [name for name in TABLE_ORDER if name in totals_df.columns]
    return totals_df.filter("cost <= 0").select(
        *keys, F.col("power").cast("double"), "cost"
    )


def year_and_month() -> dict[str, Column]:
    """Return expressions that split `version_ym` into `version_y` and `version_m`."""
    return {
        "version_y": F.expr("int(int(version_ym) div 100)"),
        "version_m": F.expr("int(version_ym) % 100"),
    }


def technology_flags() -> dict[str, Column]:
    """One-hot encode the studied technologies, since their numeric codes imply a false ordering."""
    return {
        flag: F.expr(f"int(id_tecnologia = '{code}')")
        for flag, code in zip(TECHNOLOGY_FLAGS, TECHNOLOGIES)
    }


def collect_distinct_months(df: DataFrame) -> list[int]:
    """Collect the distinct months to the driver as a sorted list."""
    month_rows = collect_bounded(
        df.selectExpr("int(version_ym)").distinct(), MAX_MONTHS, "different months"
    )
    return sorted(month for (month,) in month_rows)


def with_calendar_and_flags(
    df: DataFrame, months: list[int] | None = None
) -> DataFrame:
    """Add year, month, technology flags and `month_no`.

    `month_no` is 1 plus the number of earlier entries in `months`, which defaults to the distinct months in `df`.
    """
    months_array = F.lit(
        collect_distinct_months(df) if months is None else months
    ).cast("array<int>")
    month_no = (
        F.size(
            F.filter(
                months_array, lambda month: month < F.col("version_ym").cast("int")
            )
        )
        + 1
    )
    return df.withColumns(
        {**year_and_month(), "month_no": month_no, **technology_flags()}
    )


def with_previous_cost(df: DataFrame, max_window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Add the previous available month `previous_ym` and its cost `t1` for each plant and technology.

    Rows with no earlier month are dropped. If a month has duplicates, its minimum cost is used. The lag normally
    uses a single window partitioned by plant. If any plant has more than `max_window_rows` rows, the data is first
    aggregated to one row per plant-month and the result is joined back.
    """
    plant_keys = ["id_upr", "id_tecnologia"]
    plant_window = Window.partitionBy(*plant_keys).orderBy(
        F.col("version_ym").cast("long")
    )
    latest_month_min_cost = F.max(
        F.struct("version_ym", (-F.col("cost")).alias("outlay"))
    )

    def add_lag_columns(monthly_df: DataFrame) -> DataFrame:
        lagged_df = monthly_df.withColumn(
            "earlier",
            latest_month_min_cost.over(
                plant_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        lag_cols = {
            "t1": -F.col("earlier.outlay"),
            "previous_ym": F.col("earlier.version_ym"),
        }
        return (
            lagged_df.filter("earlier IS NOT NULL")
            .withColumns(lag_cols)
            .drop("earlier")
        )

    if max_group_size(df, plant_keys) <= max_window_rows:
        return add_lag_columns(
            df.select(
                *PLANT_MONTH_KEYS,
                *(name for name in df.columns if name not in PLANT_MONTH_KEYS),
            )
        )
    previous_df = add_lag_columns(
        df.groupBy(*PLANT_MONTH_KEYS).agg(F.min("cost").alias("cost"))
    ).drop("cost")
    return df.join(previous_df.hint("merge"), list(PLANT_MONTH_KEYS))


def build_features(totals_df: DataFrame, months: list[int] | None = None) -> DataFrame:
    """Return the keys, `cost` and the thirteen `ENGINEERED_FEATURES`, materialized for reuse across training passes."""
    df = with_calendar_and_flags(materialize(drop_refunds(totals_df)), months)
    return materialize(with_previous_cost(df).drop("previous_ym"))


def split_and_scale(
    features: DataFrame, keys: Sequence[str] = ROW_ID
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets and standardise both with training statistics to avoid data leakage."""
    train_df, test_df = split_train_test(mark_test_rows(features, keys))
    scales = measure_scales(train_df, ENGINEERED_FEATURES)
    return standardise(train_df, scales), standardise(test_df, scales)


@job
def calendar_onehot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month, sequential month number and one-hot technology flags for each plant-month."""
    return with_calendar_and_flags(
        drop_refunds(read_plant_totals(spark, data_dir))
    ).drop(*PLANT_MONTH_KEYS)


@job
def lag_cost_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant-month's cost `t0` and the same plant's lagged cost `t1`."""
    lagged_df = with_previous_cost(drop_refunds(read_plant_totals(spark, data_dir)))
    return lagged_df.select(
        "row_id", *PLANT_MONTH_KEYS, F.col("cost").alias("t0"), "t1", "previous_ym"
    )


@job
def lag_cost_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cost `t0` and its lag `t1` over the whole table, which usually comes from another plant."""
    costs_df = drop_refunds(read_plant_totals(spark, data_dir)).drop("power")
    lagged_df = with_previous_row(costs_df, TABLE_ORDER, ["cost", "row_id"]).dropna(
        subset="previous"
    )
    return lagged_df.selectExpr(
        "row_id",
        "cost AS t0",
        "previous.cost AS t1",
        "previous.row_id AS previous_row_id",
    )


@job
def stable_row_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return a reproducible random sample of the wide table for inspection."""
    sample_df = stable_sample(read_table(spark, data_dir, "plant_months"), size)
    return sample_df.select(
        "row_id", "pick_no", *PLANT_MONTH_KEYS, F.col("power_mwh").cast("double")
    )


@job
def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 90/10 train/test split of the wide table and return each row's `is_test` flag."""
    flagged_df = mark_test_rows(read_table(spark, data_dir, "plant_months"))
    train_df, test_df = split_train_test(flagged_df)
    OutputFolder(spark, output_dir).write_all(training_set=train_df, test_set=test_df)
    return flagged_df.select("row_id", "is_test")


@job
def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of the sorted wide table and assign them to five contiguous cross-validation folds."""
    keys = read_table(spark, data_dir, "plant_months").select(*TABLE_ORDER)
    return assign_contiguous_folds(keys, TABLE_ORDER).select(
        "row_id", "row_no", "fold_no"
    )


def _verify_inverse_scaling(df: DataFrame, scales: dict[str, ScalingStats]) -> None:
    def exceeds_tolerance(value: Column, scale: ScalingStats) -> Column:
        tolerance = _ROUND_TRIP_TOLERANCE * (F.abs(value) + abs(scale.mean) + 1)
        return F.abs(scale.restore(scale.standardise(value)) - value) > tolerance

    has_mismatch = F.greatest(
        *(exceeds_tolerance(F.col(name), scale) for name, scale in scales.items())
    )
    require_equal(
        "Rows that the inverse scaling does not restore",
        0,
        df.filter(has_mismatch).count(),
    )


@job
def standard_scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each raw feature value with its z-scores based on the training set and on its own split.

    The training statistics are saved for scoring after verifying that the scaling is invertible.
    """
    flagged_df = mark_test_rows(build_features(read_plant_totals(spark, data_dir)))
    train_scales, test_scales = run_concurrently(
        spark,
        [
            partial(measure_scales, split_df, ENGINEERED_FEATURES)
            for split_df in split_train_test(flagged_df)
        ],
    )
    _verify_inverse_scaling(flagged_df, train_scales)
    scale_rows = [(name, *scale) for name, scale in train_scales.items()]
    scales_df = create_small_dataframe(
        spark, scale_rows, "feature_name string, mean double, deviation double"
    )
    OutputFolder(spark, output_dir).write("training_scales", scales_df)

    def build_struct(name: str) -> Column:
        raw = F.col(name).cast("double")
        train_scaled = train_scales[name].standardise(raw)
        split_scaled = F.when(
            F.col("is_test"), test_scales[name].standardise(raw)
        ).otherwise(train_scaled)
        return F.struct(
            raw.alias("raw_value"),
            train_scaled.alias("by_train"),
            split_scaled.alias("by_side"),
        ).alias(name)

    long_df = flagged_df.unpivot(
        ["row_id", "is_test"],
        list(map(build_struct, ENGINEERED_FEATURES)),
        "feature_name",
        "value",
    )
    return long_df.select("row_id", "feature_name", "is_test", "value.*")
