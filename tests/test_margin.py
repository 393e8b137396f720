"""Tests for the long and wide margin tables and the pipeline that builds them."""

import csv

import pytest
from pyspark.sql import functions as F

from sparkspread.plans.margin import long_table, runs, stages, wide_table
from sparkspread.sources.outputs import OutputFolder, VerificationError
from tests.builders import (
    balance,
    cost_row,
    file_rows,
    make_dataframe,
    market_row,
    plant_month,
    settlement_text,
    sheet_rows,
    trade_row,
    trade_line,
    waste_entry,
    workbook,
)
from tests.compare import assert_rows_equal, read_exported_lines

RAW_SOURCES = {
    "market_settlements": [trade_row(i_v_tot="100.75", q_v_tot="2.5")],
    "ledger_balances": [
        balance("201801", "-30.9", id_upr=" U1 "),
        balance("201802", "-50"),
    ],
    "waste_entries": [waste_entry("31/01/2018", 5.5)],
}
EXPECTED_MARGINS = [
    ("201801", "U1", "NC", 2.5, -35, 65),
    ("201802", "U1", "NC", None, -50, -50),
]


def test_assigns_one_area_per_plant_without_duplicating_rows(spark, tables, output_dir):
    costs = [
        cost_row("-1,9", id_area_sistema="ESPAÑA"),
        cost_row("-2", id_area_sistema=" PORTUGAL", id_grupo_empresarial="EMPRESA2"),
        cost_row("x", id_upr="NA", id_area_sistema="PORTUGAL"),
    ]
    market = [
        market_row("7"),
        market_row("8", id_upr="U2"),
        market_row("9", id_unidad="MWH"),
    ]
    result = long_table.integrated_margin_job(
        spark, tables(stage_costs=costs, stage_market=market), output_dir
    )
    assert_rows_equal(
        result.select("id_upr", "id_area_sistema", "valor"),
        [
            ("U1", "PORTUGAL", -1),
            ("U1", "PORTUGAL", 7),
            ("U2", "ESPAÑA", 8),
            (None, "ESPAÑA", 0),
        ],
    )
    assert (
        len(read_exported_lines(OutputFolder(spark, output_dir), "integrated_margin"))
        == 5
    )


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda df: df.union(df), "Rows of the long table"),
        (lambda df: df.withColumn("valor", F.col("valor") + 1), "Control total"),
        (
            lambda df: df.withColumn("id_area_sistema", F.lit(None).cast("string")),
            "Rows with an area",
        ),
    ],
)
def test_corrupted_long_table_is_not_published(
    spark, tables, output_dir, monkeypatch, damage, complaint
):
    original_long_margin = long_table.long_margin
    monkeypatch.setattr(
        long_table, "long_margin", lambda *args: damage(original_long_margin(*args))
    )
    with pytest.raises(VerificationError, match=complaint):
        long_table.integrated_margin_job(
            spark, tables(stage_market=[market_row("7")]), output_dir
        )
    assert not OutputFolder(spark, output_dir).has("integrated_margin")


def test_wide_table_with_duplicate_keys_is_not_published(spark):
    duplicates_df = make_dataframe(
        spark, "plant_months", [plant_month(1, -1, 1), plant_month(2, -2, 2)]
    )
    with pytest.raises(VerificationError):
        wide_table.publish_wide_margin(duplicates_df, OutputFolder(spark))


def test_dynamic_pivot_exports_concept_names_as_headers(spark, tables, output_dir):
    concepts = {"OTROS": "1", "Otros": "2", "a`b;c": "0", "id_upr": "4"}
    costs = [
        cost_row(amount, id_concepto_ctrl=concept)
        for concept, amount in concepts.items()
    ]
    data_dir = tables(stage_costs=costs, stage_market=[market_row("5", id_upr="U2")])
    wide_table.open_concept_pivot(spark, data_dir, output_dir)
    header, *rows = csv.reader(
        read_exported_lines(OutputFolder(spark, output_dir), "margin_by_concept"),
        delimiter=";",
    )
    assert header[3:] == ["M. Diario", "OTROS", "Otros", "a`b;c", "id_upr (concept)"]
    assert [row[3:] for row in sorted(rows)] == [
        ["", "1", "2", "0", "4"],
        ["5", "", "", "", ""],
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_misdecoded_names_are_reported_and_repaired(spark, tables, output_dir):
    # The mojibake is intentional test data.
    costs = [
        cost_row("1", id_concepto_ctrl=" DesvÃ\xados", id_area_sistema=area)
        for area in ("ESPAÃ\x83Â\x91A", "NA")
    ]
    market = [
        market_row("1", id_concepto_ctrl=name)
        for name in ("DesvÃ\xados", "Desvíos", None)
    ]
    assert_rows_equal(
        stages.repair_misdecoded_text(
            spark, tables(stage_costs=costs, stage_market=market), output_dir
        ),
        [
            ("id_concepto_ctrl", "DesvÃ\xados", "Desvíos", 1, 3),
            ("id_concepto_ctrl", "Desvíos", "Desvíos", 0, 1),
            ("id_area_sistema", "ESPAÃ\x83Â\x91A", "ESPAÑA", 2, 1),
        ],
    )
    outputs = OutputFolder(spark, output_dir)
    assert_rows_equal(
        outputs.read("stage_costs").select("id_area_sistema"), [("ESPAÑA",), ("NA",)]
    )
    assert_rows_equal(
        outputs.read("stage_market").select("id_concepto_ctrl"),
        [("Desvíos",), ("Desvíos",), (None,)],
    )


def test_file_and_table_sources_produce_same_margins(spark, tables):
    sheets = {
        "RESULT": RAW_SOURCES["waste_entries"],
        "ORIGIN_COSTS_E4E": RAW_SOURCES["ledger_balances"],
    }
    data_dir = tables(
        settlement_files=file_rows(
            settlement_text(trade_line(**RAW_SOURCES["market_settlements"][0]))
        ),
        source_workbooks=file_rows(
            *(workbook({name: sheet_rows(rows)}) for name, rows in sheets.items())
        ),
    )
    assert_rows_equal(runs.files_to_margin_run(spark, data_dir), EXPECTED_MARGINS)


def test_margins_are_unchanged_with_aqe_disabled(spark, tables, configure):
    configure("spark.sql.adaptive.enabled", "false")
    assert_rows_equal(
        runs.raw_to_margin_run(spark, tables(**RAW_SOURCES)), EXPECTED_MARGINS
    )


def test_resume_after_failure_reruns_only_incomplete_stages(
    spark, tables, output_dir, monkeypatch
):
    runs.raw_to_margin_run(spark, tables(), output_dir)
    data_dir = tables(**RAW_SOURCES)
    original_export = OutputFolder.export

    def failing_export(outputs, name, df):
        if name == "ledger":
            raise OSError("disk full")
        original_export(outputs, name, df)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setattr(OutputFolder, "export", failing_export)
        runs.raw_to_margin_run(spark, data_dir, output_dir)

    run = runs.MarginRun(spark, data_dir, output_dir)
    waste_path = run.outputs.location("waste")
    assert run.resume() == {"settlements", "waste"}
    assert run.outputs.location("waste") == waste_path
    assert_rows_equal(run.plant_margins(), EXPECTED_MARGINS)


def test_stages_run_individually_but_require_upstream_stages(spark, tables):
    run = runs.MarginRun(spark, tables(**RAW_SOURCES))
    with pytest.raises(ValueError, match="have to run before"):
        run.run(["wide_table"])
    for stage in ("ledger", "waste", "settlements", "wide_table"):
        run.run([stage])
    assert_rows_equal(run.plant_margins(), EXPECTED_MARGINS)
    run.run(["waste"])
    assert run.complete_stages() == set(runs.SOURCE_STAGES)
    assert not runs.MarginRun(spark, tables(), run.outputs.path).complete_stages()
