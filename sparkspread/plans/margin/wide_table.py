"""The wide table: one row per plant and month, one column per concept, and the energy produced."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import cast_to_double, row_total, truncate_to_euros
from sparkspread.operators.ordering import max_group_size, number_rows
from sparkspread.plans.margin.stages import (
    energy_sum,
    is_company,
    is_energy,
    is_euros,
    read_stages,
)
from sparkspread.runtime import run_concurrently
from sparkspread.sources.concept_rules import ConceptRules, read_concept_rules
from sparkspread.sources.delimited import to_delimited_lines
from sparkspread.sources.outputs import OutputFolder, VerificationError, require_equal
from sparkspread.sources.tables import read_table
from sparkspread.study import (
    CONCEPT_COLUMNS,
    COST_COLUMNS,
    KNOWN_COMPANY,
    PLANT_MONTH_KEYS,
)

WIDE_OUTPUT = "model_table"

SPREADSHEET_COLUMNS = 16_384


def integral_costs() -> Column:
    """Return the row-wise sum of the cost columns. Costs are negative."""
    return row_total(COST_COLUMNS)


def integral_margin() -> Column:
    """Return the row-wise sum of the cost and market columns."""
    return row_total(CONCEPT_COLUMNS)


def _concept_column_index(rules: ConceptRules) -> Column:
    """Map each row's concept to its index in `CONCEPT_COLUMNS`, or null if it is unmapped."""
    index_by_concept = {
        concept: CONCEPT_COLUMNS.index(column)
        for concept, column in rules.wide_columns.items()
        if column in CONCEPT_COLUMNS
    }
    lookup = F.map_from_arrays(
        F.lit(list(index_by_concept)), F.lit(list(index_by_concept.values()))
    ).cast("map<string, int>")
    return F.try_element_at(lookup, "id_concepto_ctrl")


def build_wide_margin(
    stages: DataFrame, rules: ConceptRules, company: str = KNOWN_COMPANY
) -> DataFrame:
    """Pivot a company's whole-euro amounts by concept and add `power_mwh`.

    A single conditional aggregation over euros and energy replaces a pivot and a join, so only one
    shuffle is needed. Cells with no input rows are null, and plant-months with only energy are dropped.
    """
    is_euros_with_concept = is_euros() & F.col("id_concepto_ctrl").isNotNull()
    indexed_df = (
        stages.filter(is_company(company) & (is_energy() | is_euros_with_concept))
        .dropna(subset=PLANT_MONTH_KEYS)
        .withColumns(
            {
                "column_no": F.when(is_euros(), _concept_column_index(rules)),
                "euros": truncate_to_euros(F.col("valor")),
            }
        )
    )
    concept_sums = [
        F.expr(f"sum(if(column_no = {i}, euros, NULL)) AS {name}")
        for i, name in enumerate(CONCEPT_COLUMNS)
    ]
    return (
        indexed_df.groupBy(*PLANT_MONTH_KEYS)
        .agg(
            *concept_sums,
            energy_sum().alias("power_mwh"),
            F.bool_or(is_euros()).alias("has_euros"),
        )
        .filter("has_euros")
        .drop("has_euros")
    )


def _verify_unique_keys(wide: DataFrame) -> None:
    if max_group_size(wide, PLANT_MONTH_KEYS) > 1:
        raise VerificationError(
            "The wide table has several rows for one plant and month."
        )


def publish_wide_margin(wide: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Publish the wide table after verifying that its keys are unique."""
    stored_df = outputs.write(WIDE_OUTPUT, wide, _verify_unique_keys)
    outputs.export(WIDE_OUTPUT, stored_df)
    return stored_df


@job
def model_table_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the known company's wide table, used to train the cost models."""
    wide = build_wide_margin(
        read_stages(spark, data_dir), read_concept_rules(spark, data_dir)
    )
    return publish_wide_margin(wide, OutputFolder(spark, output_dir)).withColumns(
        cast_to_double("power_mwh")
    )


def _fingerprint(wide: DataFrame) -> Row:
    """Compute an order-independent fingerprint: row count, totals and a checksum of all values."""
    checksum = F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    return wide.agg(
        F.count("*"), F.sum(integral_margin()), F.sum("power_mwh"), checksum
    ).first()


@job
def model_table_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide table as CSV for spreadsheets, verify the round trip and return each row's CSV line."""
    wide = read_table(spark, data_dir, "plant_months")

    def verify_round_trip(reloaded_df: DataFrame) -> None:
        expected, actual = run_concurrently(
            spark, [lambda: _fingerprint(wide), lambda: _fingerprint(reloaded_df)]
        )
        require_equal(
            "Rows, margin, energy and checksum of the export",
            tuple(expected),
            tuple(actual),
        )

    OutputFolder(spark, output_dir).export("plant_months", wide, verify_round_trip)
    return to_delimited_lines(wide, "row_id")


def build_concept_lists(stages: DataFrame, company: str = KNOWN_COMPANY) -> DataFrame:
    """Collect the sorted `concepts` and their whole-euro `amounts` into parallel arrays per plant and month."""
    keys = [*PLANT_MONTH_KEYS, "id_concepto_ctrl"]
    euros = stages.filter(is_euros() & is_company(company)).dropna(subset=keys)
    # Pre-aggregate so that each array's size is bounded by the number of concepts.
    totals = euros.groupBy(*keys).agg(
        F.sum(truncate_to_euros(F.col("valor"))).alias("amount")
    )
    arrays_df = totals.groupBy(*PLANT_MONTH_KEYS).agg(
        F.sort_array(F.collect_list(F.struct(keys[-1], "amount"))).alias("cells")
    )
    return arrays_df.selectExpr(
        *PLANT_MONTH_KEYS,
        "cells.id_concepto_ctrl AS concepts",
        "cells.amount AS amounts",
    )


def _export_with_concept_columns(
    outputs: OutputFolder, name: str, concepts: list[str], suffix: str
) -> None:
    # Concepts may differ only in case. Enable case sensitivity in a new session to avoid affecting other jobs.
    session = outputs.spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    case_sensitive_outputs = OutputFolder(session, outputs.path)
    mapped_df = case_sensitive_outputs.read(name).withColumn(
        "cells", F.map_from_arrays("concepts", "amounts")
    )
    headers = [
        f"{concept} (concept)" if concept in PLANT_MONTH_KEYS else concept
        for concept in concepts
    ]
    columns = [
        F.try_element_at("cells", F.lit(concept)).alias(header)
        for concept, header in zip(concepts, headers)
    ]
    case_sensitive_outputs.export(
        name + suffix, mapped_df.select(*PLANT_MONTH_KEYS, *columns)
    )


@job
def open_concept_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the margin dynamically, exporting one column named after each concept found in the data.

    Concepts beyond the spreadsheet column limit are written to additional exports, numbered from 2.
    """
    outputs = OutputFolder(spark, output_dir)
    chunk_size = SPREADSHEET_COLUMNS - len(PLANT_MONTH_KEYS)
    stored_df = outputs.write(
        "margin_by_concept", build_concept_lists(read_stages(spark, data_dir))
    )
    numbered_df, n_concepts = number_rows(
        stored_df.select(F.explode("concepts").alias("concept")).distinct(), ["concept"]
    )
    for part, offset in enumerate(range(0, max(n_concepts, 1), chunk_size), start=1):
        concepts = sorted(
            row.concept
            for row in numbered_df.filter(
                F.col("row_no").between(offset + 1, offset + chunk_size)
            ).collect()
        )
        _export_with_concept_columns(
            outputs, "margin_by_concept", concepts, f"_{part}" if part > 1 else ""
        )
    return stored_df
