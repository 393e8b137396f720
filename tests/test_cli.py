"""End-to-end CLI tests, from importing source files to job output."""

from decimal import Decimal

import pytest

from sparkspread.catalogue import get_all_jobs
from sparkspread.cli import main
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.tables import read_table
from tests.builders import (
    settlement_text,
    sheet_rows,
    trade_line,
    waste_entry,
    workbook,
)
from tests.compare import assert_rows_equal, read_exported_lines


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        job_descriptions.keys()
        == get_all_jobs().keys()
        > {"raw_to_margin_run", "stream_plant_margin"}
    )


def test_imports_settlement_file_and_runs_report(spark, tmp_path, output_dir):
    source = tmp_path / "trades.csv"
    data_dir = str(tmp_path / "data")
    source.write_bytes(
        settlement_text(trade_line(id_upr='"Año;1"', q_h24="0.5"), "", line_end="\r\n")
    )
    main(["import", "market_settlements", str(source), data_dir])
    imported_df = read_table(spark, data_dir, "market_settlements")
    assert_rows_equal(
        imported_df.select("id_upr", "q_h24"), [("Año;1", Decimal("0.5"))]
    )
    main(["run", "hourly_total_check", data_dir, output_dir])
    assert (
        OutputFolder(spark, output_dir).read("hourly_total_check").first().gap_mwh
        == 0.5
    )


def test_imports_workbooks_and_computes_costs(spark, tmp_path, output_dir):
    source = tmp_path / "closings"
    data_dir = str(tmp_path / "data")
    source.mkdir()
    (source / "cierre 100%.xlsx").write_bytes(
        workbook({"RESULT": sheet_rows([waste_entry("31/12/2017", 12.5)])})
    )
    main(["import", "source_workbooks", str(source), data_dir])
    assert (
        read_table(spark, data_dir, "source_workbooks").first().file_name
        == "cierre 100%.xlsx"
    )
    main(["run", "waste_workbooks_job", data_dir, output_dir])
    assert read_exported_lines(OutputFolder(spark, output_dir), "waste")[1].endswith(
        "CANON_NC_EST;-12,50;EUROS"
    )


def test_imports_staging_csv_using_header_and_encoding(spark, tmp_path):
    source = tmp_path / "market.csv"
    data_dir = str(tmp_path / "data")
    header = '"VALOR";"VERSION";"ID_UPR";"ID_GRUPO_EMPRESARIAL";"ID_TECNOLOGIA";"ID_CONCEPTO_CTRL";"ID_UNIDAD"'
    source.write_bytes(
        f'{header}\r\n" 1,5";201801;U1;EMPRESA1;NC;"Desvíos";NA\r\n'.encode(
            "iso-8859-1"
        )
    )
    main(["import", "stage_market", str(source), data_dir, "--encoding", "ISO-8859-1"])
    expected = ("201801", "U1", "EMPRESA1", "NC", "Desvíos", "NA", " 1,5")
    assert_rows_equal(read_table(spark, data_dir, "stage_market"), [expected])
    with pytest.raises(SystemExit, match="lacks .*id_area_sistema"):
        main(["import", "stage_costs", str(source), data_dir])


def test_imports_wide_csv_as_modelling_input(spark, tmp_path):
    source = tmp_path / "wide.csv"
    data_dir = str(tmp_path / "data")
    # One column name is intentionally mis-encoded (mojibake).
    header = "VERSION;ID_UPR;ID_TECNOLOGIA;M. Diario;CANON_NC_CATALUÃ\x91A;Unlisted;POWER_MWH"
    source.write_text(
        f"{header}\n201802;U1;NC;7,0;;1;2,5\n201801;U1;NC;;-3,0;1;\n", "utf-8"
    )
    main(["import", "plant_months", str(source), data_dir])
    imported_df = read_table(spark, data_dir, "plant_months")
    assert_rows_equal(
        imported_df.select(
            "row_id", "version_ym", "m_diario", "canon_nc_cataluna", "atr", "power_mwh"
        ),
        [(1, 201801, None, -3, None, None), (2, 201802, 7, None, None, Decimal("2.5"))],
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, output_dir):
    with pytest.raises(SystemExit, match="waste_entries.parquet"):
        main(["run", "nuclear_waste_job", str(tmp_path), output_dir])
