"""Convert nuclear waste charges to monthly cost rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.dates import day_of_serial, month_key, parse_day
from sparkspread.functions.numbers import cast_to_double, point_amount
from sparkspread.plans.costs.workbooks import load_sheet
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.tables import read_table
from sparkspread.sources.workbooks import is_number_cell
from sparkspread.study import EUROS, KNOWN_COMPANY, NUCLEAR, SPAIN

WASTE_OUTPUT = "waste"
WASTE_SHEET = "RESULT"
_USED_COLUMNS = ("fc_periodo", "id_nodo", "id_cuenta", "id_unidad", "valor")


def _to_cost_rows(entries: DataFrame, entry_date: Column, charge: Column) -> DataFrame:
    return entries.filter((F.col("id_unidad") == EUROS) & (charge != 0)).select(
        month_key(entry_date).alias("version_ym"),
        F.col("id_nodo").alias("id_upr"),
        F.lit(NUCLEAR).alias("id_tecnologia"),
        F.lit(KNOWN_COMPANY).alias("id_grupo_empresarial"),
        F.lit(SPAIN).alias("id_area_sistema"),
        F.col("id_cuenta").alias("id_concepto_ctrl"),
        (-charge).alias("valor"),
        "id_unidad",
    )


def compute_waste_costs(entries: DataFrame) -> DataFrame:
    """Return one cost row per non-zero euro entry, negated: costs are positive at source but negative in the margin."""
    return _to_cost_rows(entries, parse_day(F.col("fc_periodo")), F.col("valor"))


def load_waste_costs_from_workbooks(
    workbooks: DataFrame, outputs: OutputFolder
) -> DataFrame:
    """Load waste costs from the closing workbooks. Dates may be Excel serial numbers; charges must be numeric cells."""

    def parse_numeric_cell(name: str) -> Column:
        return F.when(is_number_cell(name), point_amount(F.col(name)))

    entries = load_sheet(
        workbooks, WASTE_SHEET, _USED_COLUMNS, outputs, "waste_unreadable_workbooks"
    )
    entry_date = F.coalesce(
        day_of_serial(parse_numeric_cell("fc_periodo")), parse_day(F.col("fc_periodo"))
    )
    return _to_cost_rows(entries, entry_date, parse_numeric_cell("valor"))


@job
def nuclear_waste_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the waste entries as signed monthly costs in the common cost schema."""
    costs = compute_waste_costs(read_table(spark, data_dir, "waste_entries"))
    return (
        OutputFolder(spark, output_dir)
        .publish(WASTE_OUTPUT, costs)
        .withColumns(cast_to_double("valor"))
    )


@job
def waste_workbooks_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish waste costs directly from the source workbooks, and report unreadable workbooks."""
    outputs = OutputFolder(spark, output_dir)
    costs = load_waste_costs_from_workbooks(
        read_table(spark, data_dir, "source_workbooks"), outputs
    )
    return outputs.publish(WASTE_OUTPUT, costs).withColumns(cast_to_double("valor"))
