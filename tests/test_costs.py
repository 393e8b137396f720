"""Tests for the ledger and waste cost jobs with table and workbook inputs."""

import io
import re
import zipfile
from html import unescape

import pytest

from sparkspread.operators import ordering
from sparkspread.plans.costs import ledger, sql, waste, workbooks
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.xlsx import Workbook
from tests.awkward import generate_edge_case_tables
from tests.builders import balance, file_rows, sheet_rows, waste_entry, workbook
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    read_exported_lines,
)


def _select_monthly_amounts(df):
    return df.select("version_ym", "valor")


def test_computes_balance_deltas_within_each_year(spark, tables, output_dir):
    balances = {
        "201801": "10",
        "201802": "25.5",
        "201804": "40",
        "201805": "x",
        "201806": "70",
        "201901": "8",
    }
    data_dir = tables(ledger_balances=[balance(*row) for row in balances.items()])
    result_df = ledger.ledger_cost_job(spark, data_dir, output_dir)
    assert_rows_equal(
        _select_monthly_amounts(result_df),
        zip(balances, [10.0, 15.5, 14.5, None, 70.0, 8.0]),
    )
    february_line = read_exported_lines(OutputFolder(spark, output_dir), "ledger")[2]
    assert february_line == "201802;U1;NC;EMPRESA1;ESPAÑA;ATR;15,50;EUROS"


def test_only_cost_job_computes_deltas_across_sub_accounts(spark, tables):
    data_dir = tables(
        ledger_balances=[
            balance("201803", "9"),
            balance("201803", "20", id_e4e_nodo="b"),
        ]
    )
    assert_rows_equal(
        ledger.ledger_cost_job(spark, data_dir).select("valor"), [(9.0,), (11.0,)]
    )
    assert_rows_equal(
        ledger.ledger_monthly_by_account(spark, data_dir).select("monthly"),
        [(9.0,), (20.0,)],
    )
    assert_rows_equal(
        ledger.ledger_method_drift(spark, data_dir),
        [("2018", "U1", "ATR", 20.0, 29.0, -9.0)],
    )


def test_costs_match_reference_sql_when_window_partitions_span_tasks(
    spark, tables, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 3)
    data_dir = tables(**generate_edge_case_tables())
    assert_matches_sql(
        ledger.ledger_cost_job(spark, data_dir), sql.LEDGER_COSTS, data_dir
    )


def test_ledger_workbook_costs_match_reference_sql(spark, tables):
    rows = generate_edge_case_tables()["ledger_balances"]
    workbook_contents = [
        workbook({"PORTADA": [["Costes"]], "ORIGIN_COSTS_E4E": sheet_rows(rows[::2])}),
        workbook(
            {
                "ORIGIN_COSTS_E4E": sheet_rows(rows[1::2]),
                "ORIGIN_COSTS_E4E_ANT": sheet_rows(rows),
            },
            share_text=False,
        ),
    ]
    data_dir = tables(
        source_workbooks=file_rows(*workbook_contents), ledger_balances=rows
    )
    assert_matches_sql(
        ledger.ledger_workbooks_job(spark, data_dir), sql.LEDGER_COSTS, data_dir
    )


def test_numeric_cells_are_read_as_text(spark, tables):
    sheet = sheet_rows(
        [balance("201801", "1.5"), balance(201802.0, 1e-05), balance(201802, 4)]
    )
    sheet[0][sheet[0].index("VERSION_YM")] = "VERSION"
    data_dir = tables(source_workbooks=file_rows(workbook({"ORIGIN_COSTS_E4E": sheet})))
    result_df = ledger.ledger_workbooks_job(spark, data_dir)
    assert_rows_equal(
        _select_monthly_amounts(result_df), [("201801", 1.5), ("201802", 2.50001)]
    )


def test_waste_job_parses_text_and_serial_dates_and_reports_corrupt_workbooks(
    spark, tables, output_dir
):
    entries = [
        waste_entry("31/12/2017", 12.5),
        waste_entry(43131.5, -2),
        waste_entry("43131", 3),
        waste_entry("31/01/2018", "4"),
        waste_entry("31/01/2018", 0),
        waste_entry("31/01/2018", 7, id_unidad="MWH"),
    ]
    workbook_bytes = workbook(
        {"Result": sheet_rows(entries[:1]), "RESULT": [[], *sheet_rows(entries), []]}
    )
    # The second and third files are intentionally corrupt.
    data_dir = tables(
        source_workbooks=file_rows(
            workbook_bytes,
            workbook_bytes[:200],
            b"",
            workbook({"Hoja1": []}),
            workbook_bytes,
        )
    )
    result_df = waste.waste_workbooks_job(spark, data_dir, output_dir)
    assert_rows_equal(
        _select_monthly_amounts(result_df),
        [("201712", -12.5), ("201801", 2.0), (None, -3.0)] * 2,
    )
    assert_rows_equal(
        OutputFolder(spark, output_dir)
        .read("waste_unreadable_workbooks")
        .select("file_id"),
        [(2,), (3,)],
    )


@pytest.mark.parametrize("share_text", [True, False])
def test_inventory_counts_non_empty_cells(spark, tables, share_text):
    workbook_bytes = workbook(
        {"Años": [["a", None, 0], [], ["", ""], [" "]], "Vacía": []}, share_text
    )
    assert_rows_equal(
        workbooks.workbook_inventory(
            spark, tables(source_workbooks=file_rows(workbook_bytes, b"no workbook"))
        ),
        [
            (1, 1, "Años", True, 2, 2, 3),
            (1, 2, "Vacía", True, 0, 0, 0),
            (2, 0, None, False, None, None, None),
        ],
    )


def test_reader_handles_rich_text_formulas_and_missing_cell_references():
    row_xml = """<row>
        <c t="inlineStr"><is><r><t>CANON</t></r><r><t> HID</t></r><rPh><t>reading aid</t></rPh></is></c>
        <c><f>1+1</f><v>2</v></c><c s="3"/><c t="e"><v>#N/A</v></c><c r="AB1" t="b"><v>1</v></c></row>"""
    assert list(Workbook(workbook({"Hoja": row_xml})).rows("Hoja")) == [
        {1: "CANON HID", 2: 2.0, 4: "#N/A", 28: "TRUE"}
    ]


def _parse_sheet_with_regex(content, sheet_name):
    """Parse a sample workbook sheet using only regexes, as an independent reference for the XLSX reader."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id_match = re.search(
        rf'name="{sheet_name}"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    if not rel_id_match:
        return []
    sheet_path = re.search(
        rf'Id="{rel_id_match[1]}"[^>]*Target="([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )

    def get_cell_text(attributes, inner_xml):
        return unescape(
            re.sub(
                "<[^>]*>",
                "",
                (
                    shared_strings[int(inner_xml[3:-4])]
                    if 't="s"' in attributes
                    else inner_xml
                ),
            )
        )

    header, *rows = (
        {
            column: get_cell_text(*cell)
            for column, *cell in re.findall(
                r'<c r="([A-Z]+)\d+"([^>]*)>(.*?)</c>', row_xml, re.S
            )
        }
        for row_xml in parts[f"xl/{sheet_path}"].split("<row")[1:]
    )
    return [
        {header[column].lower(): value for column, value in row.items()} for row in rows
    ]


def test_sample_ledger_workbooks_match_reference_parser(spark, sample_dir, tables):
    contents = (
        connect_duckdb(sample_dir)
        .sql("SELECT file_bytes FROM source_workbooks")
        .fetchall()
    )
    rows = [
        row
        for (content,) in contents
        for row in _parse_sheet_with_regex(content, ledger.LEDGER_SHEET)
    ]
    assert len(rows) > 500
    assert_matches_sql(
        ledger.ledger_workbooks_job(spark, sample_dir),
        sql.LEDGER_COSTS,
        tables(ledger_balances=rows),
    )
