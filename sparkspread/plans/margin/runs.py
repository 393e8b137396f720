"""Restartable end-to-end margin pipeline, from raw sources to the wide table."""

import threading
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import sum_or_zero
from sparkspread.plans.costs.ledger import (
    LEDGER_OUTPUT,
    filter_ledger_entries,
    load_ledger_from_workbooks,
    compute_monthly_costs,
)
from sparkspread.plans.costs.waste import (
    WASTE_OUTPUT,
    compute_waste_costs,
    load_waste_costs_from_workbooks,
)
from sparkspread.plans.margin.long_table import LONG_OUTPUT, publish_long_margin
from sparkspread.plans.margin.stages import clean_stage, union_stages
from sparkspread.plans.margin.wide_table import (
    WIDE_OUTPUT,
    integral_costs,
    integral_margin,
    publish_wide_margin,
    build_wide_margin,
)
from sparkspread.plans.settlements.monthly import (
    ENERGY_OUTPUT,
    EUROS_OUTPUT,
    compute_monthly_settlements,
    publish_settlements,
)
from sparkspread.runtime import run_concurrently, materialize
from sparkspread.sources.commits import CommitLog
from sparkspread.sources.concept_rules import read_concept_rules
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.settlement_files import read_trades
from sparkspread.sources.stage_text import STAGE_SOURCES, read_stage_text
from sparkspread.sources.tables import read_table
from sparkspread.study import PLANT_MONTH_KEYS

# Stages within a group are independent; the margin stages depend on the outputs of the source stages.
SOURCE_STAGES = ("settlements", "waste", "ledger")
MARGIN_STAGES = ("long_table", "wide_table")
STAGES = SOURCE_STAGES + MARGIN_STAGES

OUTPUTS_BY_STAGE = {
    "settlements": (EUROS_OUTPUT, ENERGY_OUTPUT),
    "waste": (WASTE_OUTPUT,),
    "ledger": (LEDGER_OUTPUT,),
    "long_table": (LONG_OUTPUT,),
    "wide_table": (WIDE_OUTPUT,),
}


class MarginRun:
    """Runs pipeline stages, storing their outputs and completion status in an output folder.

    Reads the three raw tables or, if `from_files` is set, the delivered files and workbooks.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        from_files: bool = False,
    ):
        self.outputs = OutputFolder(spark, output_dir)
        self._spark = spark
        self._table = partial(read_table, spark, data_dir)
        self._rules = read_concept_rules(spark, data_dir)
        self._from_files = from_files
        self._sources = {"data_dir": str(data_dir), "from_files": from_files}
        self._progress = CommitLog(spark, f"{self.outputs.path}/progress")
        self._progress_lock = threading.Lock()

    def complete_stages(self) -> set[str]:
        """Return the stages that completed for the current sources and are up to date with upstream stages."""
        record = self._progress.latest()
        return (
            set(record["complete"])
            if record and record["sources"] == self._sources
            else set()
        )

    def run(self, stages: Sequence[str] = STAGES) -> None:
        """Recompute the given stages. Rerunning a source stage invalidates the margin stages."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}.")
        source_stages = [stage for stage in SOURCE_STAGES if stage in stages]
        margin_stages = [stage for stage in MARGIN_STAGES if stage in stages]
        completed = self.complete_stages()
        if margin_stages and (
            missing := set(SOURCE_STAGES) - completed - set(source_stages)
        ):
            raise ValueError(
                f"The stages {sorted(missing)} have to run before {margin_stages}."
            )
        self._record(
            completed - set(stages) - set(MARGIN_STAGES if source_stages else ())
        )
        for group in (source_stages, margin_stages):
            run_concurrently(
                self._spark, [partial(self._run_stage, stage) for stage in group]
            )

    def resume(self) -> set[str]:
        """Run only the incomplete stages and return the names of the reused ones."""
        reused = self.complete_stages()
        self.run([stage for stage in STAGES if stage not in reused])
        return reused

    def plant_margins(self) -> DataFrame:
        """Return energy, costs and margin per plant and month from the stored wide table."""
        return self.outputs.read(WIDE_OUTPUT).select(
            *PLANT_MONTH_KEYS,
            F.col("power_mwh").cast("double"),
            integral_costs().alias("integral_costs"),
            integral_margin().alias("integral_margin"),
        )

    def stage_rows(self) -> DataFrame:
        """Read, clean and union the stored outputs of the source stages."""
        market = self.outputs.read(EUROS_OUTPUT).unionByName(
            self.outputs.read(ENERGY_OUTPUT)
        )
        waste = self.outputs.read(WASTE_OUTPUT).withColumn(
            "cost_source", F.lit("waste")
        )
        ledger = self.outputs.read(LEDGER_OUTPUT).withColumn(
            "cost_source", F.lit("ledger")
        )
        return union_stages(clean_stage(market), clean_stage(waste.unionByName(ledger)))

    def exported_stage_rows(self) -> DataFrame:
        """Return the same rows as `stage_rows`, read from the source stages' CSV exports."""
        paths = {
            name: self.outputs.location(f"{name}_csv") for name, _, _ in STAGE_SOURCES
        }
        return union_stages(
            *map(clean_stage, read_stage_text(self._spark, paths, "UTF-8"))
        )

    def _record(self, completed: set[str]) -> None:
        self._progress.commit({"sources": self._sources, "complete": sorted(completed)})

    def _run_stage(self, stage: str) -> None:
        stage_runners = {
            "settlements": self._settle_trades,
            "waste": self._cost_waste,
            "ledger": self._cost_ledger,
            "long_table": lambda: publish_long_margin(self.stage_rows(), self.outputs),
            "wide_table": lambda: publish_wide_margin(
                build_wide_margin(self.stage_rows(), self._rules), self.outputs
            ),
        }
        stage_runners[stage]()
        with self._progress_lock:
            self._record(self.complete_stages() | {stage})

    def _settle_trades(self) -> None:
        if self._from_files:
            trades = read_trades(self._table("settlement_files"))
        else:
            trades = self._table("market_settlements")
        publish_settlements(compute_monthly_settlements(trades), self.outputs)

    def _cost_waste(self) -> None:
        if self._from_files:
            costs = load_waste_costs_from_workbooks(
                self._table("source_workbooks"), self.outputs
            )
        else:
            costs = compute_waste_costs(self._table("waste_entries"))
        self.outputs.publish(WASTE_OUTPUT, costs)

    def _cost_ledger(self) -> None:
        if self._from_files:
            ledger = load_ledger_from_workbooks(
                self._table("source_workbooks"), self.outputs
            )
        else:
            ledger = self._table("ledger_balances")
        self.outputs.publish(
            LEDGER_OUTPUT,
            compute_monthly_costs(filter_ledger_entries(ledger, self._rules)),
        )


@job
def raw_to_margin_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stage from the three raw tables, and return each plant's monthly margin."""
    run = MarginRun(spark, data_dir, output_dir)
    run.run()
    return run.plant_margins()


@job
def files_to_margin_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stage from the delivered files and workbooks, and return each plant's monthly margin."""
    run = MarginRun(spark, data_dir, output_dir, from_files=True)
    run.run()
    return run.plant_margins()


@job
def margin_from_stage_text(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    expected_total: int | None = None,
) -> DataFrame:
    """Publish the long and wide margin tables from stage text files, and return the long table.

    `folder` must contain files or subfolders prefixed with the names in `STAGE_SOURCES`.
    """
    outputs = OutputFolder(spark, output_dir)
    paths = {name: f"{folder}/{name}*" for name, _, _ in STAGE_SOURCES}
    stages = materialize(union_stages(*map(clean_stage, read_stage_text(spark, paths))))
    long_table = publish_long_margin(stages, outputs, expected_total=expected_total)
    publish_wide_margin(
        build_wide_margin(stages, read_concept_rules(spark, folder)), outputs
    )
    return long_table


@job
def margin_run_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted run and report each output's row count, total and whether it was reused.

    If no stage is complete yet, run the source stages first, then resume in a second run.
    """
    initial_run = MarginRun(spark, data_dir, output_dir)
    if not initial_run.complete_stages():
        initial_run.run(SOURCE_STAGES)
    resumed_run = MarginRun(spark, data_dir, initial_run.outputs.path)
    reused = resumed_run.resume()
    summaries = [
        resumed_run.outputs.read(name).select(
            F.lit(name).alias("stage_name"),
            F.count("*").alias("n_rows"),
            sum_or_zero(integral_margin() if name == WIDE_OUTPUT else "valor")
            .cast("double")
            .alias("total"),
            F.lit(stage in reused).alias("reused"),
        )
        for stage, output_names in OUTPUTS_BY_STAGE.items()
        for name in output_names
    ]
    return reduce(DataFrame.unionByName, summaries)
