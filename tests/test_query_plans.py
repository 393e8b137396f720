"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from sparkspread.plans.costs import ledger
from sparkspread.plans.exploration import margins
from sparkspread.plans.forecasting import features
from sparkspread.plans.margin import long_table, wide_table
from sparkspread.plans.margin.stages import read_stages
from sparkspread.plans.settlements import monthly, reports, sharing, updates
from sparkspread.sources.concept_rules import STANDARD_RULES
from sparkspread.sources.settlement_files import read_trades
from sparkspread.sources.tables import read_table


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


def _executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _count_shuffles(df):
    return len(re.findall(r"\bExchange ", _executed_plan(df)))


def test_trades_are_pruned_filtered_and_preaggregated_before_single_shuffle(
    spark, sample_dir
):
    totals_df = monthly.market_totals(
        monthly.compute_in_scope_nets(
            read_table(spark, sample_dir, "market_settlements")
        )
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", _executed_plan(totals_df)
    ).groups()
    assert (
        "In(id_tecnologia" in pushed_filters
        and "In(id_grupo_empresarial" in pushed_filters
    )
    assert "q_h01" not in read_schema and "id_contrato_bilateral" not in read_schema
    assert _count_shuffles(totals_df) == 1 and "partial_sum" in _executed_plan(
        totals_df
    )


def test_report_year_filter_is_pushed_down(spark, sample_dir):
    assert "StringContains(fc_periodo,/2018 )" in _executed_plan(
        reports.concept_revenue_by_month(spark, sample_dir)
    )


def test_files_are_parsed_once_without_python_udfs(spark, sample_dir):
    trades_df = read_trades(read_table(spark, sample_dir, "settlement_files"))
    plan = _executed_plan(
        monthly.market_totals(monthly.compute_in_scope_nets(trades_df))
    )
    assert plan.count("FileScan") == plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_wide_table_uses_one_shuffle_and_no_join(spark, sample_dir):
    wide_df = wide_table.build_wide_margin(
        read_stages(spark, sample_dir), STANDARD_RULES
    )
    assert _count_shuffles(wide_df) == 1 and "Join" not in _executed_plan(wide_df)


def test_lookups_and_splits_do_not_shuffle_large_table(spark, sample_dir):
    trades_df, aliases_df = (
        read_table(spark, sample_dir, name)
        for name in ("market_settlements", "unit_aliases")
    )
    assert _count_shuffles(sharing.pseudonymise(trades_df, aliases_df)) == 0
    assert _count_shuffles(long_table.long_margin(read_stages(spark, sample_dir))) == 0
    assert _count_shuffles(features.train_test_split(spark, sample_dir)) == 0


def test_margin_extremes_use_top_k_without_global_sort(spark, sample_dir):
    extremes_df = margins.margin_extremes(spark, sample_dir)
    assert (
        _executed_plan(extremes_df).count("TakeOrderedAndProject") == 2
        and _count_shuffles(extremes_df) == 0
    )


def test_latest_load_filter_is_pushed_down(spark, sample_dir):
    _, latest_df = updates.split_latest_load(
        read_table(spark, sample_dir, "market_settlements")
    )
    assert re.search(r"PushedFilters: .*EqualTo\(fc_carga,", _executed_plan(latest_df))


def test_cost_lag_uses_one_scan_one_shuffle_and_no_join(spark, sample_dir):
    lagged_df = features.lag_cost_by_plant(spark, sample_dir)
    assert _executed_plan(lagged_df).count("FileScan") == _count_shuffles(
        lagged_df
    ) == 1 and "Join" not in _executed_plan(lagged_df)


def test_ledger_is_not_rescanned_after_balances_are_materialised(spark, sample_dir):
    costs_df = ledger.compute_monthly_costs(
        ledger.filter_ledger_entries(
            read_table(spark, sample_dir, "ledger_balances"), STANDARD_RULES
        )
    )
    assert "FileScan" not in _executed_plan(costs_df) and _count_shuffles(costs_df) == 1
