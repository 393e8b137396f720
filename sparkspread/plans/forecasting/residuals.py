"""Residual analysis of two baseline models: linear regression of cost on energy, and mean cost per technology."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import rounded_percent, sum_or_zero
from sparkspread.models import PREDICTION
from sparkspread.models.metrics import (
    MODEL,
    summarize_errors,
    residual,
    residual_histograms,
    union_predictions,
    worst_predictions,
)
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.operators.sampling import mark_test_rows, split_train_test
from sparkspread.operators.statistics import least_squares_line
from sparkspread.plans.exploration.frames import read_plant_totals
from sparkspread.runtime import materialize
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.tables import read_table

N_WORST_ROWS = 5

# Scales the score, sqrt(sum of squared residuals) / (mean cost)^2, to a readable magnitude.
_SCORE_FACTOR = 1e7


class BaselineModels:
    """The two baseline models, fitted on the training split of the full wide table."""

    def __init__(self, totals_df: DataFrame):
        self.rows = materialize(
            totals_df.select(
                "row_id", "id_tecnologia", F.col("power").cast("double"), "cost"
            )
        )
        self._training, self._test = split_train_test(mark_test_rows(self.rows))
        regression_exprs = least_squares_line("power", "cost", flat_if_constant=True)
        self._fit: Row = self._training.agg(
            *regression_exprs, F.avg("cost").alias("mean_cost")
        ).first()

    def line(self) -> DataFrame:
        """Predict the test set with the least-squares regression line."""
        return self._test.withColumn(
            PREDICTION,
            F.lit(self._fit.intercept) + F.lit(self._fit.slope) * F.col("power"),
        )

    def technology_mean(self) -> DataFrame:
        """Predict the test set with each technology's mean cost, falling back to the global training mean."""
        means_df = broadcast_if_small(
            self._training.groupBy("id_tecnologia").agg(F.avg("cost").alias(PREDICTION))
        )
        joined_df = self._test.join(means_df, "id_tecnologia", "left")
        return joined_df.withColumn(
            PREDICTION, F.coalesce(PREDICTION, F.lit(self._fit.mean_cost))
        )

    def both(self) -> DataFrame:
        """Return the union of both models' predictions, labelled by `model_name`."""
        return union_predictions(
            {"line": self.line(), "technology_mean": self.technology_mean()}
        )


@job
def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test MAE and MSE of both baselines, as raw values and as percentages normalised by mean cost."""
    baselines = BaselineModels(read_plant_totals(spark, data_dir))
    global_mean_cost = baselines.rows.agg(F.avg("cost")).scalar()
    return summarize_errors(baselines.both(), MODEL).select(
        MODEL,
        "n_test",
        "mae",
        "mse",
        rounded_percent(F.col("mae"), global_mean_cost).alias("mae_pct_all"),
        F.col("mae_pct").alias("mae_pct_test"),
        "nmse_pct",
    )


@job
def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each baseline's test residuals, with 50 equal-width bins."""
    return residual_histograms(
        BaselineModels(read_plant_totals(spark, data_dir)).both()
    )


@job
def worst_residuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the five test rows with the largest linear baseline errors and write the wide table without them."""
    outliers_df = materialize(
        worst_predictions(
            BaselineModels(read_plant_totals(spark, data_dir)).line(), N_WORST_ROWS
        )
    )
    filtered_df = read_table(spark, data_dir, "plant_months").join(
        F.broadcast(outliers_df), "row_id", "left_anti"
    )
    OutputFolder(spark, output_dir).write("plant_months_without_worst", filtered_df)
    return outliers_df.select("rank_no", "row_id", "cost", PREDICTION, "residual")


@job
def score_without_lowest_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear baseline's test score with and without its lowest residual to measure outlier sensitivity."""
    residuals_df = (
        BaselineModels(read_plant_totals(spark, data_dir))
        .line()
        .withColumn("residual", residual())
    )
    min_residual_row = (
        residuals_df.orderBy("residual", "row_id").select("row_id").first()
    )
    excluded_id = F.lit(min_residual_row.row_id if min_residual_row else None).cast(
        "bigint"
    )
    is_included = F.col("row_id") != excluded_id
    squared_error = F.col("residual") ** 2
    score_terms = {
        "score_left": F.when(is_included, squared_error),
        "score_all": squared_error,
    }
    return residuals_df.agg(
        excluded_id.alias("skipped_row_id"),
        F.count_if(is_included).alias("n_left"),
        *(
            F.try_divide(
                F.sqrt(sum_or_zero(terms)) * _SCORE_FACTOR, F.avg("cost") ** 2
            ).alias(name)
            for name, terms in score_terms.items()
        ),
    )
