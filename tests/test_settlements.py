"""Test settlement jobs with handwritten trades and input files."""

import gzip
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from sparkspread.plans.settlements import monthly, reports, sharing, updates
from sparkspread.plans.settlements.sql import net_amounts_sql
from sparkspread.sources.incremental import (
    Delivery,
    IncrementalTable,
    month_partition,
    trading_day_partition,
)
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.settlement_files import read_trade_text
from sparkspread.sources.tables import SchemaError
from sparkspread.study import Scope
from tests.builders import (
    arrow_table,
    make_dataframe,
    settlement_text,
    trade_row,
    trade_line,
)
from tests.compare import assert_rows_equal, connect_duckdb, read_exported_lines
from tests.traffic import recording_stages

TRADES = [
    trade_row("01/01/2018", i_v_tot=100, i_c_tot=-20, q_v_tot=5),
    trade_row("31/01/2018", i_v_tot="30.25", q_v_tot=3),
    trade_row("01/02/2018", i_v_tot=7, q_v_tot=0),
    trade_row("02/02/2018", i_v_tot=0, i_c_tot=-7, q_v_tot=None),
    trade_row("31/02/2018", i_v_tot=None, i_c_tot=5),
    trade_row(id_mercado_electrico="Banda", i_v_tot=10, i_c_tot=-10),
    trade_row(id_mercado_electrico="Banda", id_grupo_empresarial="EMPRESA9"),
    trade_row(id_mercado_electrico="Energia SEIE"),
    trade_row(id_tecnologia="XX"),
]


def test_monthly_job_nets_filters_and_publishes(spark, tables, output_dir):
    data_dir = tables(market_settlements=TRADES)
    for _ in range(2):
        result_df = monthly.market_settlement_job(spark, data_dir, output_dir)
    assert_rows_equal(
        result_df.select("version_ym", "id_unidad", "valor"),
        [
            ("201801", "EUROS", 110.25),
            ("201801", "MWH", 8.0),
            ("201802", "EUROS", 0.0),
            (None, "MWH", 1.0),
        ],
    )
    outputs = OutputFolder(spark, output_dir)
    assert outputs.read("settlements_mwh").count() == 2
    assert read_exported_lines(outputs, "settlements_eur") == [
        "version_ym;id_upr;id_grupo_empresarial;id_tecnologia;id_concepto_ctrl;id_unidad;valor",
        "201801;U1;EMPRESA1;NC;M. Diario;EUROS;110,25",
        "201802;U1;EMPRESA1;NC;M. Diario;EUROS;0,00",
    ]


def test_monthly_settlements_respect_custom_scope(spark):
    result_df = monthly.compute_monthly_settlements(
        make_dataframe(spark, "market_settlements", TRADES),
        Scope(companies=("EMPRESA9",)),
    )
    assert_rows_equal(
        result_df.select("id_concepto_ctrl", "id_unidad"),
        [("Banda", "EUROS"), ("Banda", "MWH")],
    )


def test_pseudonymised_trades_do_not_leak_unit_codes(spark, tables, output_dir):
    trades = [
        trade_row(id_grupo="U1-G1"),
        trade_row(id_grupo="U1-G1"),
        trade_row(id_upr="U2"),
        trade_row(id_upr=None),
    ]
    aliases = [{"id_upr": "U1", "alias_upr": alias} for alias in ("b", "B", "B", None)]
    sharing.pseudonymise_units(
        spark, tables(market_settlements=trades, unit_aliases=aliases), output_dir
    )
    outputs = OutputFolder(spark, output_dir)
    shared_df = outputs.read("shared_settlements")
    assert_rows_equal(shared_df.select("alias_upr"), [("B",), ("B",), (None,), (None,)])
    assert "U1" not in str(shared_df.collect())
    assert_rows_equal(outputs.read("alias_coverage"), [(4, 2)])


def test_approximate_quartiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir
):
    groups = defaultdict(list)
    daily_nets = (
        connect_duckdb(sample_dir)
        .sql(f"SELECT id_mercado_electrico, euros, mwh FROM {net_amounts_sql()}")
        .fetchall()
    )
    for market, *net_amounts in daily_nets:
        for measure, net_amount in zip(("EUROS", "MWH"), net_amounts):
            if net_amount:
                groups[market, measure].append(float(net_amount))
    result = reports.approx_settlement_quartiles(spark, sample_dir).collect()
    assert len(result) == len(groups)
    for market, measure, count, min_value, max_value, *quartiles in result:
        values = np.sort(groups[market, measure])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                np.abs(
                    np.flatnonzero(values == quartile) + 1 - probability * count
                ).min()
                <= 0.01 * count + 1
            )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tables
):
    codes = ["", None, "A", "a"]
    trades = [
        trade_row(id_upr=f"U{i}", id_contrato_bilateral=codes[i % 4])
        for i in range(50_000)
    ]
    baseline, duplicated = (
        reports.approx_distinct_units(
            spark, tables(market_settlements=trades * n)
        ).first()
        for n in (1, 2)
    )
    assert (baseline.n_rows, baseline.n_contracts) == (50_000, 2)
    assert baseline.n_units == duplicated.n_units == pytest.approx(50_000, rel=0.03)


# Intentionally malformed test input.
RAGGED_FILE = settlement_text(
    trade_line(id_upr='"Año; ""uno"""', i_v_tot=" 1e+02 "),
    "",
    trade_line(id_upr='"NA"', i_v_tot="NA"),
    "15/01/2018 00:00:00; short ",
    trade_line(id_upr="long") + ";1",
    trade_line(id_upr="date", fc_periodo="31/02/2018 00:00:00", i_v_tot="1,5"),
    trade_line(id_upr="amount", i_v_tot="1,5"),
    line_end="\r\n",
)


# A valid file, plus variants with intentionally swapped or renamed header columns.
STANDARD_FILE = settlement_text(trade_line(), trade_line())
SWAPPED_COLUMNS_FILE = (
    STANDARD_FILE.replace(b"Q_V_TOT", b"#")
    .replace(b"I_V_TOT", b"Q_V_TOT")
    .replace(b"#", b"I_V_TOT")
)
RENAMED_COLUMN_FILE = STANDARD_FILE.replace(b"I_C_TOT", b"IMPORTE")


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    for name, content in {
        "usual.csv": STANDARD_FILE,
        "swapped.csv.gz": gzip.compress(SWAPPED_COLUMNS_FILE),
        "none": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert_rows_equal(
        read_trade_text(spark, str(tmp_path)).selectExpr(
            "int(q_v_tot)", "int(i_v_tot)"
        ),
        [(1, 10), (10, 1)] * 2,
    )
    (tmp_path / "renamed.csv").write_bytes(RENAMED_COLUMN_FILE)
    with pytest.raises(SchemaError, match="renamed.csv.*I_C_TOT"):
        read_trade_text(spark, str(tmp_path))


def test_upsert_does_not_overwrite_newer_extraction(spark, output_dir):
    table = IncrementalTable(
        OutputFolder(spark, output_dir), "current", trading_day_partition()
    )
    deliveries = {
        "newer": trade_row(fc_extraccion="01/03/2018 05:00:00", i_v_tot=3),
        "older": trade_row(fc_extraccion="28/02/2018 05:00:00", i_v_tot=20),
        "undated": trade_row(fc_extraccion="pendiente", i_v_tot=100),
        "as new": trade_row(fc_extraccion="01/03/2018 05:00:00", i_v_tot=4),
    }
    for name in [*deliveries, "newer"]:
        updates.upsert_restatements(
            table,
            Delivery(name),
            make_dataframe(spark, "market_settlements", [deliveries[name]]),
        )
    assert_rows_equal(
        table.read().selectExpr("date(extracted_at)", "n_rows", "int(euros)"),
        [(date(2018, 3, 1), 2, 7)],
    )


def test_restatements_are_aggregated_and_ranked_with_bounded_task_size(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(updates, "TRADES_PER_TASK", 10, raising=False)
    table = IncrementalTable(
        OutputFolder(spark, output_dir), "current_trades", trading_day_partition()
    )
    trades = [trade_row(id_upr=f"P{i}") for i in range(200)] + [
        trade_row(id_upr="P0")
    ] * 50
    with recording_stages(spark) as stages:
        updates.upsert_restatements(
            table, Delivery("all"), make_dataframe(spark, "market_settlements", trades)
        )
    assert (
        sum(stage.n_tasks >= 20 and stage.rows_received >= 200 for stage in stages) >= 2
    )
    expected = [("P0", 51, 510), *((f"P{i}", 1, 10) for i in range(1, 200))]
    assert_rows_equal(
        table.read().selectExpr("id_upr", "n_rows", "int(euros)"), expected
    )


def test_incremental_merge_is_idempotent_and_adds_late_data(spark, tables, output_dir):
    initial_dir = tables(
        market_settlements=[
            trade_row("01/01/2018"),
            trade_row("20/01/2018"),
            trade_row("10/02/2018"),
        ]
    )
    late_dir = tables(
        market_settlements=[trade_row("05/01/2018", fc_carga="01/06/2018 07:00:00")]
    )
    for data_dir in (initial_dir, initial_dir, late_dir):
        result_df = updates.settlement_incremental_merge(spark, data_dir, output_dir)
    assert_rows_equal(
        result_df.select("version_ym", "euros", "n_rows"),
        [("201801", 30.0, 3), ("201802", 10.0, 1)],
    )


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ([trade_row()], [trade_row(id_upr="U2")], [("U1", 10.0, 1), ("U2", 10.0, 1)]),
        (
            [trade_row("01/01/2018"), trade_row("02/01/2018")],
            [trade_row("02/01/2018")],
            [("U1", 20.0, 2)],
        ),
        (
            [trade_row()],
            [trade_row(), trade_row(), trade_row(i_v_tot=5)],
            [("U1", 25.0, 3)],
        ),
        (
            [trade_row(fc_carga=None)],
            [trade_row(fc_carga=None), trade_row(fc_carga="later")],
            [("U1", 20.0, 2)],
        ),
    ],
    ids=["same load time", "later load resent", "grown load", "unreadable load times"],
)
def test_incremental_merge_adds_only_new_records(
    spark, tables, output_dir, first, second, expected
):
    for batch in (first, second):
        result_df = updates.settlement_incremental_merge(
            spark, tables(market_settlements=batch), output_dir
        )
    assert_rows_equal(result_df.select("id_upr", "euros", "n_rows"), expected)


def test_restatement_with_same_load_time_rewrites_only_affected_partition(
    spark, tables, output_dir
):
    restatement = trade_row(
        "02/01/2018", fc_extraccion="01/03/2018 05:00:00", i_v_tot=99
    )
    for batch in (
        [
            trade_row("01/01/2018", fc_carga=restatement["fc_carga"]),
            trade_row("02/01/2018"),
        ],
        [restatement],
    ):
        result_df = updates.settlement_restatement_upsert(
            spark, tables(market_settlements=batch), output_dir
        )
    assert_rows_equal(
        result_df.selectExpr("left(fc_periodo, 2)", "euros"),
        [("01", 10.0), ("02", 99.0)],
    )
    table = IncrementalTable(
        OutputFolder(spark, output_dir), "current_trades", trading_day_partition()
    )
    (unchanged_path,), (rewritten_path,) = (
        table.read([day]).inputFiles() for day in ("2018-01-01", "2018-01-02")
    )
    assert (
        "/v000001-" in unchanged_path
        and "/v000002-" in rewritten_path
        and spark.read.parquet(rewritten_path).count() == 1
    )


def test_refresh_is_idempotent_and_preserves_other_month_partitions(
    spark, tables, output_dir
):
    existing_trades = [
        trade_row("01/01/2018"),
        trade_row("01/01/2018", id_upr="U2"),
        trade_row("01/02/2018"),
    ]
    data_dir = tables(
        market_settlements=[
            *existing_trades,
            trade_row("09/01/2018", i_v_tot=5, fc_carga="01/06/2018 07:00:00"),
        ]
    )
    for _ in range(2):
        result_df = updates.settlement_month_refresh(spark, data_dir, output_dir)
        assert_rows_equal(
            result_df,
            [("201801", "U1", 10.0, 15.0, 1), ("201801", "U2", 10.0, 10.0, 0)],
        )
    table = IncrementalTable(
        OutputFolder(spark, output_dir), "unit_month_totals", month_partition()
    )
    assert all("/v000001-" in path for path in table.read(["201802"]).inputFiles())
    assert all("/v000002-" in path for path in table.read(["201801"]).inputFiles())


def test_refresh_backfills_missed_load(spark, tables, output_dir):
    loads = [trade_row("01/01/2018"), trade_row("02/01/2018"), trade_row("03/01/2018")]
    for n_loads in (1, 3):
        result_df = updates.settlement_month_refresh(
            spark, tables(market_settlements=loads[:n_loads]), output_dir
        )
    assert_rows_equal(result_df, [("201801", "U1", 20.0, 30.0, 1)])


@pytest.mark.parametrize(
    "file_name",
    ["first.parquet", "second.parquet"],
    ids=["history rewritten", "file added"],
)
def test_refresh_of_existing_output_matches_full_rebuild(spark, tmp_path, file_name):
    source_dir = tmp_path / "market_settlements.parquet"
    source_dir.mkdir()
    pq.write_table(
        arrow_table(
            "market_settlements", [trade_row("05/01/2018"), trade_row("05/12/2017")]
        ),
        source_dir / "first.parquet",
    )
    updates.settlement_month_refresh(spark, str(tmp_path), str(tmp_path / "used"))
    new_trades = [
        trade_row("09/01/2018"),
        trade_row("01/01/2018", i_v_tot=100),
        trade_row(fc_carga="soon", i_v_tot=1_000),
    ]
    pq.write_table(
        arrow_table("market_settlements", new_trades), source_dir / file_name
    )

    output_dirs = [str(tmp_path / name) for name in ("used", "fresh")]
    refreshed, rebuilt = (
        updates.settlement_month_refresh(spark, str(tmp_path), path).collect()
        for path in output_dirs
    )
    assert refreshed == rebuilt and refreshed[0].euros_after == (
        1_110 if file_name == "first.parquet" else 1_120
    )
    refreshed, rebuilt = (
        IncrementalTable(
            OutputFolder(spark, path), "unit_month_totals", month_partition()
        )
        for path in output_dirs
    )
    assert_rows_equal(refreshed.read(), rebuilt.read().collect())
