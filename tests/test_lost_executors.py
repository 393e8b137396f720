"""Test that job results are unchanged by repeated loss of shuffle output, simulating executor failures."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import RDD

from sparkspread.models import ensembles
from sparkspread.plans.exploration import cost_lines
from sparkspread.plans.forecasting import comparison, features
from sparkspread.plans.margin import reports, runs
from sparkspread.plans.settlements import monthly
from sparkspread.sources.outputs import OutputFolder
from sparkspread.streaming import settlements
from tests.compare import assert_matches_sql, assert_rows_equal, read_exported_lines
from tests.test_sql_agreement import SQL_OF_JOB


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    """Repeatedly unregister all map output, with exponential backoff so that jobs can finish."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark._jvm.org.apache.spark.SparkEnv.get().executorId()

    def drop_map_outputs() -> None:
        delay = 0.1
        while not stop_event.wait(delay):
            tracker.removeOutputsOnExecutor(executor_id)
            delay *= 1.2

    fault_injector = threading.Thread(target=drop_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.fixture(autouse=True)
def several_tasks_per_stage(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize(
    "job",
    [
        features.lag_cost_whole_table,
        reports.power_summary,
        comparison.knn_cost_model,
        cost_lines.iterated_residual_trim,
        runs.raw_to_margin_run,
        settlements.stream_distinct_settlements,
    ],
)
def test_results_match_sql_despite_shuffle_output_loss(spark, sample_dir, job):
    with losing_shuffle_output(spark):
        assert_matches_sql(job(spark, sample_dir), SQL_OF_JOB[job], sample_dir)


def test_grid_search_scores_are_unchanged_when_cached_shards_are_lost(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(comparison, "BOOSTING_GRID", comparison.BOOSTING_GRID[-1:])
    monkeypatch.setattr(ensembles, "TURNS_PER_CHECKPOINT", 3)
    expected = comparison.boosted_grid_search(spark, sample_dir).collect()
    monkeypatch.setattr(RDD, "persist", lambda rdd, level: rdd)
    with losing_shuffle_output(spark):
        assert_rows_equal(comparison.boosted_grid_search(spark, sample_dir), expected)


def test_sorted_export_has_no_missing_or_duplicate_lines(spark, sample_dir, output_dir):
    with losing_shuffle_output(spark):
        monthly.market_settlement_job(spark, sample_dir, output_dir)
    outputs = OutputFolder(spark, output_dir)
    _, *lines = read_exported_lines(outputs, "settlements_eur")
    assert len(lines) == len(set(lines)) == outputs.read("settlements_eur").count()
