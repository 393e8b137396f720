"""Long-format margin table: one company's euro-denominated rows, enriched with their system area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import sum_or_zero, truncate_to_euros
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.plans.margin.stages import is_company, is_euros, read_stages
from sparkspread.runtime import run_concurrently
from sparkspread.sources.outputs import OutputFolder, require_equal
from sparkspread.study import KNOWN_COMPANY, PLANT_MONTH_KEYS, SPAIN

LONG_OUTPUT = "integrated_margin"
AREA = "id_area_sistema"


def long_margin(stages: DataFrame, company: str = KNOWN_COMPANY) -> DataFrame:
    """Return a company's euro-denominated rows, truncated to whole euros, with a single area per plant.

    Only cost rows have an area, and the lookup uses those of all companies. A plant with several areas gets the
    maximum value, so the join never fans out; a plant with none defaults to Spain.
    """
    area_lookup_df = (
        stages.filter(F.isnotnull(AREA)).groupBy("id_upr").agg(F.max(AREA).alias(AREA))
    )
    euros_df = stages.filter(is_euros() & is_company(company)).drop(AREA)
    return euros_df.join(broadcast_if_small(area_lookup_df), "id_upr", "left").select(
        *PLANT_MONTH_KEYS,
        "id_grupo_empresarial",
        F.coalesce(AREA, F.lit(SPAIN)).alias(AREA),
        "id_concepto_ctrl",
        truncate_to_euros(F.col("valor")).alias("valor"),
    )


def publish_long_margin(
    stages: DataFrame,
    outputs: OutputFolder,
    company: str = KNOWN_COMPANY,
    expected_total: int | None = None,
) -> DataFrame:
    """Publish the long table if it has no null areas and its row count and total reconcile with the sources.

    Both sides of the reconciliation use the same parser, so only an external `expected_total`, such as
    the figure from the accounting records, can detect amounts lost during parsing.
    """
    euros_df = stages.filter(is_euros() & is_company(company))
    control_totals_df = euros_df.agg(
        F.count("*").alias("n_rows"),
        sum_or_zero(truncate_to_euros(F.col("valor"))).alias("total"),
    )
    expected, margin_df = run_concurrently(
        outputs.spark, [control_totals_df.first, lambda: long_margin(stages, company)]
    )

    def validate_output(saved_df: DataFrame) -> None:
        n_rows, n_rows_with_area, total = saved_df.agg(
            F.count("*"), F.count(AREA), sum_or_zero("valor")
        ).first()
        require_equal("Rows with an area", n_rows, n_rows_with_area)
        require_equal("Rows of the long table", expected.n_rows, n_rows)
        require_equal("Control total of the long table", expected.total, total)
        if expected_total is not None:
            require_equal(
                "Outside control total of the long table", expected_total, total
            )

    saved_df = outputs.write(LONG_OUTPUT, margin_df, validate_output)
    outputs.export(LONG_OUTPUT, saved_df)
    return saved_df


@job
def integrated_margin_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected_total: int | None = None,
) -> DataFrame:
    """Union the known company's market, ledger and waste rows and publish the validated long margin table."""
    outputs = OutputFolder(spark, output_dir)
    return publish_long_margin(
        read_stages(spark, data_dir), outputs, expected_total=expected_total
    )


@job
def area_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the defaults, overwritten areas and fan-out that joining euro rows to all plant areas would cause."""
    source_area = F.col("own_area")
    n_area_rows = F.col("n_own")
    plant_window = Window.partitionBy("id_upr")
    # Pre-aggregate to one row per plant and area, so the join's result can be derived without running it.
    area_counts_df = (
        read_stages(spark, data_dir)
        .groupBy("id_upr", F.col(AREA).alias("own_area"))
        .agg(F.count_if(is_euros() & is_company()).alias("n_own"))
    )
    plant_counts_df = area_counts_df.withColumns(
        {
            "n_areas": F.count_if(F.isnotnull("id_upr") & source_area.isNotNull())
            .over(plant_window)
            .cast("int"),
            "n_rows": F.sum(n_area_rows).over(plant_window),
            "n_named": F.sum(
                F.when(source_area.isNotNull(), n_area_rows).otherwise(0)
            ).over(plant_window),
        }
    )
    n_unchanged = sum_or_zero(F.when(source_area == F.col(AREA), n_area_rows))
    return (
        plant_counts_df.withColumn(
            AREA, F.when(F.col("n_areas") > 0, source_area).otherwise(SPAIN)
        )
        .filter(F.isnotnull(AREA) & (F.col("n_rows") > 0))
        .groupBy("id_upr", AREA, "n_areas", "n_rows")
        .agg((F.max("n_named") - n_unchanged).alias("n_replaced"))
    )
