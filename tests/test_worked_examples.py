"""Tests that run jobs on small inputs and compare against hand-calculated results."""

from datetime import date

import pytest

from sparkspread.cli import main
from sparkspread.plans.costs import ledger
from sparkspread.plans.exploration import cost_lines, frames, margins
from sparkspread.plans.forecasting import features, residuals, rivals
from sparkspread.plans.margin import long_table, reports, runs, stages, wide_table
from sparkspread.plans.settlements.reports import settlement_filter_audit
from sparkspread.sources.outputs import OutputFolder
from tests.builders import (
    balance,
    cost_row,
    file_rows,
    market_row,
    plant_month,
    sheet_rows,
    trade_row,
    workbook,
)
from tests.compare import assert_rows_equal, read_exported_lines

RIVAL = {"id_upr": "R1", "id_grupo_empresarial": "EMPRESA2"}

# These rows satisfy cost = -100 - 2 * power.
LINEAR_COST_ROWS = [
    plant_month(1, -120, 10),
    plant_month(2, -140, 20),
    plant_month(3, -160, 30),
]


def energy_row(amount, **overrides):
    return market_row(amount, id_unidad="MWH", **overrides)


def test_wide_table_truncates_euros_per_row_but_not_energy(spark, tables):
    market = [
        market_row("10,9"),
        market_row("10,9"),
        energy_row("1,25"),
        energy_row("x"),
        energy_row("9", id_upr="U2"),
    ]
    costs = [
        cost_row("-3,9"),
        cost_row("-1", id_upr="U3", id_concepto_ctrl="Unlisted"),
        cost_row("-7", **RIVAL),
    ]
    result = wide_table.model_table_job(
        spark, tables(stage_market=market, stage_costs=costs)
    )
    assert_rows_equal(
        result.select("id_upr", "m_diario", "atr", "banda", "power_mwh"),
        [("U1", 20, -3, None, 1.25), ("U3", None, None, None, None)],
    )


def test_rival_estimate_uses_known_cost_per_mwh_for_same_month(spark, tables):
    market = [energy_row("10"), energy_row("4", **RIVAL), market_row("100", **RIVAL)]
    market += [energy_row("1", version_ym="201802", **RIVAL)]
    assert_rows_equal(
        rivals.rival_margin_estimate(
            spark, tables(stage_market=market, stage_costs=[cost_row("-25")])
        ),
        [
            ("201801", "EMPRESA2", "NC", 100.0, 4.0, -2.5, -10.0, 90.0),
            ("201802", "EMPRESA2", "NC", 0.0, 1.0, None, None, None),
        ],
    )


def test_rival_plant_cost_is_predicted_by_regression_and_backtested_against_actuals(
    spark, tables
):
    market = [energy_row("50", **RIVAL), market_row("1000", **RIVAL)]
    costs = [cost_row("-230", **RIVAL), cost_row("-9", version_ym="201802", **RIVAL)]
    data_dir = tables(
        plant_months=LINEAR_COST_ROWS, stage_market=market, stage_costs=costs
    )
    expected_estimate = ("201801", "R1", "NC", "EMPRESA2", 1000.0, 50.0, -200.0, 800.0)
    assert_rows_equal(rivals.rival_plant_margins(spark, data_dir), [expected_estimate])
    assert_rows_equal(
        rivals.rival_cost_backtest(spark, data_dir),
        [("EMPRESA2", "NC", 1, -230.0, -200.0, 30.0, 900.0)],
    )


def test_area_lookup_join_reports_fan_out_for_plant_in_two_areas(spark, tables):
    costs = [
        cost_row("-1", id_area_sistema=area)
        for area in ("ESPAÑA", "ESPAÑA", "PORTUGAL")
    ]
    data_dir = tables(
        stage_market=[market_row("1"), market_row("1", id_upr="U2")], stage_costs=costs
    )
    expected = [
        ("U1", "ESPAÑA", 2, 4, 1),
        ("U1", "PORTUGAL", 2, 4, 2),
        ("U2", "ESPAÑA", 0, 1, 0),
    ]
    assert_rows_equal(long_table.area_lookup_join(spark, data_dir), expected)


def test_control_totals_reconcile_euro_amounts_by_source(spark, tables):
    market = [market_row("10,5"), market_row("?"), market_row("3,5", id_upr="NA")]
    costs = [cost_row("-2,25", cost_source="waste", id_concepto_ctrl="Unlisted")]
    assert_rows_equal(
        reports.margin_control_totals(
            spark, tables(stage_market=market, stage_costs=costs)
        ),
        [
            ("market", 3, 1, 14.0, 13, 3, 0, 10),
            ("waste", 1, 0, -2.25, -2, 0, -2, 0),
            ("all", 4, 1, 11.75, 11, 3, -2, 10),
        ],
    )


def test_ledger_gap_report_includes_only_anomalous_series(spark, tables):
    valid_rows = [balance("201801", "1"), balance("201802", "2e15")]
    rows_with_gaps = [
        balance("201802", "1", id_upr="U2"),
        balance("201805", "1,5", id_upr="U2", id_e4e_nodo=None),
    ]
    result = ledger.ledger_gap_report(
        spark,
        tables(
            ledger_balances=[*valid_rows, *rows_with_gaps, balance("201901", "1e30")]
        ),
    )
    assert_rows_equal(
        result, [(2018, "U2", "ATR", 2, 5, 2, 2, 1), (2019, "U1", "ATR", 1, 1, 0, 1, 1)]
    )


def test_filter_audit_attributes_dropped_net_amounts_to_first_matching_rule(
    spark, tables
):
    trades = [
        trade_row(),
        trade_row(i_c_tot=None, id_tecnologia="XX", id_grupo_empresarial="EMPRESA9"),
        trade_row(id_mercado_electrico="Banda", i_v_tot=0, q_v_tot=7),
        trade_row(id_mercado_electrico="Energia SEIE", q_v_tot=0),
    ]
    expected_euros = [
        ("kept", 1, 10.0),
        ("null_net", 1, 0.0),
        ("zero_net", 1, 0.0),
        ("excluded_market", 1, 10.0),
    ]
    expected_energy = [
        ("kept", 1, 1.0),
        ("technology", 1, 1.0),
        ("unpaid_market", 1, 7.0),
        ("zero_net", 1, 0.0),
    ]
    result = settlement_filter_audit(spark, tables(market_settlements=trades))
    assert_rows_equal(
        result,
        [("EUROS", *row) for row in expected_euros]
        + [("MWH", *row) for row in expected_energy],
    )


def test_error_metrics_for_single_test_row(spark, tables):
    """Row 5 (cost -200) is held out. The regression predicts -180 and the mean baseline -140; the overall mean is -155."""
    result = residuals.error_metrics(
        spark, tables(plant_months=[*LINEAR_COST_ROWS, plant_month(5, -200, 40)])
    )
    assert_rows_equal(
        result,
        [
            ("line", 1, 20.0, 400.0, -13, 10, 1),
            ("technology_mean", 1, 60.0, 3600.0, -39, 30, 9),
        ],
    )


def test_captured_price_report_includes_market_price(spark, tables):
    market = [
        market_row("120"),
        energy_row("3"),
        market_row("80", id_tecnologia="GN"),
        energy_row("1", id_tecnologia="GN"),
    ]
    result = reports.technology_captured_price(spark, tables(stage_market=market))
    assert_rows_equal(
        result,
        [
            ("201801", "NC", 120.0, 3.0, 40.0, 50.0),
            ("201801", "GN", 80.0, 1.0, 80.0, 50.0),
        ],
    )


def test_concepts_are_weighted_by_absolute_amount(spark, tables):
    data_dir = tables(
        plant_months=[
            plant_month(1, -10, 1, m_diario=30),
            plant_month(2, -20, 1, m_diario=60),
        ]
    )
    result = margins.concept_margin_weights(spark, data_dir).filter(
        "concept IN ('atr', 'm_diario', 'vcf')"
    )
    expected = [
        ("atr", "cost", -30, 0.25, -1.0),
        ("m_diario", "market", 90, 0.75, 1.0),
        ("vcf", "market", 0, 0.0, None),
    ]
    assert_rows_equal(result, expected)


def test_plant_series_excludes_zero_output_months(spark, tables):
    gas_plant = {"id_upr": "U2", "id_tecnologia": "GN"}
    rows = [
        plant_month(1, -120, 10),
        plant_month(2, -90, 20, version_ym=201802, **gas_plant),
        plant_month(3, -5, 0, **gas_plant),
    ]
    assert_rows_equal(
        cost_lines.plant_cost_power_series(spark, tables(plant_months=rows)),
        [
            ("U1", "NC", date(2018, 1, 1), 10.0, -120, -12.0),
            ("U2", "GN", date(2018, 2, 1), 20.0, -90, -4.5),
        ],
    )


@pytest.mark.parametrize("window_rows", [100, 1], ids=["one window", "reduced first"])
def test_lagged_cost_uses_minimum_for_duplicate_months(spark, tables, window_rows):
    monthly_costs = [
        (201801, -1),
        (201801, -5),
        (201803, -2),
        (201803, -3),
        (201804, -9),
    ]
    rows = [
        plant_month(row_id, cost, 1, version_ym=month)
        for row_id, (month, cost) in enumerate(monthly_costs)
    ]
    result = features.with_previous_cost(
        frames.read_plant_totals(spark, tables(plant_months=rows)), window_rows
    )
    assert_rows_equal(
        result.select("row_id", "t1", "previous_ym"),
        [(2, -5, 201801), (3, -5, 201801), (4, -3, 201803)],
    )


def test_very_large_amounts_are_preserved_except_in_parsing_report(spark, tables):
    data_dir = tables(
        ledger_balances=[balance("201801", "2e15")], stage_costs=[cost_row("2e15")]
    )
    assert ledger.ledger_cost_job(spark, data_dir).first().valor == 2e15
    assert long_table.integrated_margin_job(spark, data_dir).first().valor == 2 * 10**15
    parsed_df = stages.decimal_comma_parse(
        spark, tables(stage_costs=[cost_row("-1e15"), cost_row("1e40")])
    )
    assert_rows_equal(parsed_df.select("amount", "whole_amount"), [(None, 0)] * 2)


def test_workbooks_with_missing_columns_or_corrupt_cells_are_reported(
    spark, tables, output_dir
):
    header, row = sheet_rows([balance("201801", "5")])
    # Two sheets are deliberately malformed: one has trailing whitespace in a header, the other an invalid numeric cell.
    sheets = (
        [header, row],
        [[*header[:-1], "VALOR "], row],
        [header, row, [["no number"]]],
    )
    data_dir = tables(
        source_workbooks=file_rows(
            *(workbook({ledger.LEDGER_SHEET: sheet}) for sheet in sheets)
        )
    )
    assert_rows_equal(
        ledger.ledger_workbooks_job(spark, data_dir, output_dir).select("valor"),
        [(5.0,)],
    )
    errors = dict(
        OutputFolder(spark, output_dir)
        .read("ledger_unreadable_workbooks")
        .select("file_id", "error")
        .collect()
    )
    assert errors.keys() == {2, 3} and "lacks the columns VALOR" in errors[2]


def test_pivot_export_is_split_at_spreadsheet_column_limit(
    spark, tables, output_dir, monkeypatch
):
    monkeypatch.setattr(wide_table, "SPREADSHEET_COLUMNS", 5)
    costs = [
        cost_row(str(amount), id_concepto_ctrl=concept)
        for amount, concept in enumerate("ABC")
    ]
    wide_table.open_concept_pivot(spark, tables(stage_costs=costs), output_dir)
    lines = read_exported_lines(OutputFolder(spark, output_dir), "margin_by_concept_2")
    assert lines == ["version_ym;id_upr;id_tecnologia;C", "201801;U1;NC;2"]


def test_external_control_total_detects_amount_lost_in_parsing(
    spark, tables, output_dir
):
    def run_margin_job(amount):
        data_dir = tables(stage_costs=[cost_row("5"), cost_row(amount)])
        main(
            [
                "run",
                "integrated_margin_job",
                data_dir,
                output_dir,
                "--set",
                "expected_total=1239",
            ]
        )

    run_margin_job("1234,56")
    with pytest.raises(SystemExit, match="expected 1239, found 5"):
        run_margin_job("1.234,56")
    assert_rows_equal(
        OutputFolder(spark, output_dir).read(long_table.LONG_OUTPUT).select("valor"),
        [(5,), (1234,)],
    )


def test_margin_is_built_from_csv_files_with_mixed_schemas_and_encodings(
    spark, tmp_path, output_dir
):
    key_header = "VERSION;ID_UPR;ID_TECNOLOGIA;ID_GRUPO_EMPRESARIAL"
    key_values = '201801;"Año";NC;EMPRESA1'
    sources = {
        "settlements_eur.csv": (
            f'{key_header};ID_CONCEPTO_CTRL;ID_UNIDAD;VALOR\n{key_values};M. Diario;EUROS;"9,9"\n',
            "latin-1",
        ),
        "settlements_mwh.csv": (
            f"VALOR;ID_UNIDAD;{key_header}\n2,5;MWH;{key_values}\n",
            "latin-1",
        ),
        "ledger.csv": (
            f"{key_header};ID_AREA_SISTEMA;ID_CONCEPTO_CTRL;VALOR\n{key_values};PORTUGAL;ATR;-4\n",
            "utf-8",
        ),
        "ledger_late.csv": (
            f'ID_CONCEPTO_CTRL;VALOR;{key_header}\n"a;""b""\nc";NA;{key_values}\n',
            "utf-8",
        ),
        "waste.csv": (f"{key_header};VALOR\n", "utf-8"),
    }
    for file_name, (text, encoding) in sources.items():
        (tmp_path / file_name).write_text(text, encoding)
    result = runs.margin_from_stage_text(
        spark, str(tmp_path), output_dir, expected_total=5
    )
    expected_key = ("201801", "Año", "NC", "EMPRESA1", "PORTUGAL")
    assert_rows_equal(
        result,
        [
            (*expected_key, "M. Diario", 9),
            (*expected_key, "ATR", -4),
            (*expected_key, 'a;"b"\nc', 0),
        ],
    )
    wide_df = OutputFolder(spark, output_dir).read(wide_table.WIDE_OUTPUT)
    assert_rows_equal(
        wide_df.selectExpr("m_diario", "atr", "double(power_mwh)"), [(9, -4, 2.5)]
    )
