"""Test every job that has a SQL equivalent against that query on realistic, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from sparkspread.plans.costs import ledger, waste
from sparkspread.plans.costs import sql as cost_sql
from sparkspread.plans.exploration import cost_lines, frames, margins
from sparkspread.plans.exploration import sql as exploration_sql
from sparkspread.plans.forecasting import comparison, features, residuals, rivals
from sparkspread.plans.forecasting import sql as forecasting_sql
from sparkspread.plans.margin import long_table, runs, stages, wide_table
from sparkspread.plans.margin import reports as margin_reports
from sparkspread.plans.margin import sql as margin_sql
from sparkspread.plans.settlements import monthly, sharing, updates
from sparkspread.plans.settlements import reports as settlement_reports
from sparkspread.plans.settlements import sql as settlement_sql
from sparkspread.streaming import margin as margin_streams
from sparkspread.streaming import settlements as settlement_streams
from sparkspread.streaming import sql as streaming_sql
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.compare import assert_matches_sql

SQL_OF_JOB = {
    ledger.ledger_cost_job: cost_sql.LEDGER_COSTS,
    ledger.ledger_gap_report: cost_sql.LEDGER_GAPS,
    ledger.ledger_method_drift: cost_sql.METHOD_DRIFT,
    ledger.ledger_monthly_by_account: cost_sql.ACCOUNT_MONTHS,
    margin_streams.stream_ledger_monthly: cost_sql.ACCOUNT_MONTHS,
    waste.nuclear_waste_job: cost_sql.WASTE_COSTS,
    cost_lines.cost_power_density: exploration_sql.COST_POWER_GRID,
    cost_lines.iterated_residual_trim: exploration_sql.REFITTED_LINES,
    cost_lines.plant_cost_power_series: exploration_sql.PLANT_SERIES,
    cost_lines.technology_cost_lines: exploration_sql.COST_LINES,
    cost_lines.technology_month_series: exploration_sql.TECHNOLOGY_MONTHS,
    frames.technology_codes_first_seen: exploration_sql.TECHNOLOGY_NUMBERS,
    frames.trimmed_cost_frame: exploration_sql.TRIMMED_COSTS,
    margins.concept_correlation: exploration_sql.CORRELATIONS,
    margins.concept_margin_weights: exploration_sql.CONCEPT_WEIGHTS,
    margins.integral_margin_and_costs: exploration_sql.PLANT_TOTALS,
    margins.iterated_outlier_trim: exploration_sql.OUTLIER_PASSES,
    margins.margin_exploration_job: exploration_sql.TYPICAL_MARGINS,
    margins.margin_extremes: exploration_sql.MARGIN_EXTREMES,
    margins.plant_margin_evolution: exploration_sql.MARGIN_EVOLUTION,
    comparison.knn_cost_model: forecasting_sql.KNN_MEANS,
    comparison.knn_grid_search: forecasting_sql.NEIGHBOUR_COUNT_ERRORS,
    features.calendar_onehot_features: forecasting_sql.CALENDAR_FEATURES,
    features.cv_fold_assignment: forecasting_sql.FOLD_NUMBERS,
    features.lag_cost_by_plant: forecasting_sql.PREVIOUS_COST_OF_PLANT,
    features.lag_cost_whole_table: forecasting_sql.PREVIOUS_COST_IN_TABLE,
    features.stable_row_sample: forecasting_sql.SAMPLED_ROWS,
    features.standard_scale_features: forecasting_sql.SCALED_FEATURES,
    features.train_test_split: forecasting_sql.TRAIN_TEST_SPLIT,
    residuals.error_metrics: forecasting_sql.BASELINE_ERRORS,
    residuals.residual_histogram: forecasting_sql.RESIDUAL_BINS,
    residuals.score_without_lowest_residual: forecasting_sql.SCORE_WITHOUT_LOWEST,
    residuals.worst_residuals: forecasting_sql.WORST_RESIDUALS,
    rivals.rival_margin_estimate: forecasting_sql.COMPETITOR_MARGINS,
    rivals.rival_plant_margins: forecasting_sql.COMPETITOR_PLANT_MARGINS,
    long_table.area_lookup_join: margin_sql.AREA_LOOKUP,
    long_table.integrated_margin_job: margin_sql.LONG_MARGIN,
    margin_reports.concept_coverage: margin_sql.CONCEPT_COVERAGE,
    margin_reports.cost_analysis_totals: margin_sql.COST_TOTALS,
    margin_reports.margin_control_totals: margin_sql.CONTROL_TOTALS,
    margin_reports.power_summary: margin_sql.POWER_SUMMARY,
    margin_reports.source_coverage: margin_sql.SOURCE_COVERAGE,
    margin_reports.technology_captured_price: margin_sql.CAPTURED_PRICES,
    runs.margin_run_restart: margin_sql.RESTARTED_OUTPUTS,
    runs.raw_to_margin_run: margin_sql.PLANT_MARGINS,
    stages.decimal_comma_parse: margin_sql.PARSED_AMOUNTS,
    stages.stage_null_profile: margin_sql.NULL_PROFILE,
    wide_table.model_table_csv_export: margin_sql.EXPORTED_LINES,
    wide_table.model_table_job: margin_sql.WIDE_MARGIN,
    wide_table.open_concept_pivot: margin_sql.CONCEPT_LISTS,
    monthly.market_settlement_job: settlement_sql.MONTHLY_SETTLEMENTS,
    monthly.settlement_contract_months: settlement_sql.CONTRACT_MONTHS,
    settlement_reports.concept_revenue_by_month: settlement_sql.CONCEPT_REVENUE,
    settlement_reports.hourly_total_check: settlement_sql.HOURLY_GAPS,
    settlement_reports.settlement_code_values: settlement_sql.CODE_VALUES,
    settlement_reports.settlement_filter_audit: settlement_sql.FILTER_AUDIT,
    settlement_reports.technology_revenue_year: settlement_sql.TECHNOLOGY_REVENUE,
    settlement_streams.stream_monthly_settlements: settlement_sql.MONTHLY_SETTLEMENTS,
    rivals.rival_cost_backtest: forecasting_sql.BACKTESTED_LINES,
    sharing.pseudonymise_units: settlement_sql.PSEUDONYMISED_TRADES,
    updates.settlement_incremental_merge: settlement_sql.MONTHLY_TOTALS,
    updates.settlement_month_refresh: settlement_sql.REFRESHED_MONTHS,
    updates.settlement_restatement_upsert: settlement_sql.CURRENT_TRADES,
    margin_streams.stream_plant_margin: streaming_sql.PLANT_MARGINS,
    margin_streams.stream_rival_cost_scoring: streaming_sql.RIVAL_ESTIMATES,
    settlement_streams.stream_distinct_settlements: streaming_sql.DISTINCT_TRADE_TOTALS,
    settlement_streams.stream_settlement_files: streaming_sql.COMPANY_DAYS,
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield the selected comparisons as futures keyed by test name, run concurrently since small jobs leave most cores idle."""
    data_dirs = {
        "realistic": sample_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def assert_job_matches_sql(job, data):
        assert_matches_sql(
            job(spark, data_dirs[data]), SQL_OF_JOB[job], data_dirs[data]
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(assert_job_matches_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("job", SQL_OF_JOB)
def test_job_matches_reference_sql(request, comparisons, job, data):
    comparisons[request.node.name].result()
