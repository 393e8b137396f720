"""Builders for test rows, files and workbooks with sensible defaults. All values are synthetic."""

import io
import zipfile
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sparkspread.sources.concept_rules import STANDARD_RULES
from sparkspread.sources.schemas import SCHEMAS

_PLANT = {"id_upr": "U1", "id_grupo_empresarial": "EMPRESA1", "id_tecnologia": "NC"}
_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK_NAMESPACE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def trade_row(day: str = "15/01/2018", **overrides) -> dict:
    timestamps = {
        "fc_periodo": f"{day} 00:00:00",
        "fc_extraccion": f"{day} 05:00:00",
        "fc_carga": f"{day} 07:00:00",
    }
    amounts = {"q_v_tot": 1, "q_c_tot": 0, "i_v_tot": 10, "i_c_tot": 0}
    return {
        **_PLANT,
        "id_mercado_electrico": "M. Diario",
        **timestamps,
        **amounts,
        **overrides,
    }


def balance(month: str | float | None, amount: str | float | None, **overrides) -> dict:
    account = {
        "id_e4e_nodo": "a",
        "id_concepto_ctrl": "ATR",
        "id_area_sistema": "ESPAÑA",
        "id_unidad": "EUROS",
    }
    return {**_PLANT, **account, "version_ym": month, "valor": amount, **overrides}


def waste_entry(
    day: str | float | None, amount: str | float | None, **overrides
) -> dict:
    account = {"id_nodo": "U1", "id_cuenta": "CANON_NC_EST", "id_unidad": "EUROS"}
    return {**account, "fc_periodo": day, "valor": amount, **overrides}


def market_row(amount: str | None, **overrides) -> dict:
    defaults = {
        "version_ym": "201801",
        "id_concepto_ctrl": "M. Diario",
        "id_unidad": "EUROS",
    }
    return {**_PLANT, **defaults, "valor": amount, **overrides}


def cost_row(amount: str | None, **overrides) -> dict:
    return market_row(
        amount, **{"id_concepto_ctrl": "ATR", "cost_source": "ledger", **overrides}
    )


def plant_month(
    row_id: int, cost: int | None, power: str | int | None, **overrides
) -> dict:
    return {
        **_PLANT,
        "row_id": row_id,
        "version_ym": 201801,
        "atr": cost,
        "power_mwh": power,
        **overrides,
    }


def trade_line(**overrides) -> str:
    """Format a trade as a settlement file line. Values are written verbatim, without quoting."""
    fields = trade_row(**overrides)
    return ";".join(
        str(fields.get(name, "")) for name in SCHEMAS["market_settlements"].names
    )


def settlement_text(*lines: str, line_end: str = "\n") -> bytes:
    header = ";".join(
        f'"{name.upper()}"' for name in SCHEMAS["market_settlements"].names
    )
    return line_end.join([header, *lines]).encode("iso-8859-1")


def file_rows(*contents: bytes) -> list[dict]:
    """Build one row per file, with file IDs starting at 1."""
    return [
        {"file_id": file_id, "file_name": f"file{file_id}", "file_bytes": content}
        for file_id, content in enumerate(contents, start=1)
    ]


def sheet_rows(rows: list[dict]) -> list[list]:
    """Convert dicts to worksheet rows, preceded by an upper-case header row."""
    columns = list(rows[0])
    return [
        [name.upper() for name in columns],
        *([row[name] for name in columns] for row in rows),
    ]


def _sheet_xml(rows: list[list], shared_strings: list[str] | None) -> str:
    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared_strings is None:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(value)
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{chr(65 + column_index)}{row_number}", value)
            for column_index, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
    )


def workbook(sheets: dict[str, list[list] | str], share_text: bool = True) -> bytes:
    """Build an xlsx file. Each sheet is either a list of rows, where None omits a cell, or raw row XML."""
    shared_strings = [] if share_text else None
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheet_entries, relationships = "", ""
        for index, (name, rows) in enumerate(sheets.items()):
            part_path = f"worksheets/sheet{len(sheets) - index}.xml"
            rows_xml = (
                rows if isinstance(rows, str) else _sheet_xml(rows, shared_strings)
            )
            worksheet_xml = f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{part_path}", worksheet_xml)
            sheet_entries += f'<sheet name="{name}" r:id="link{index}"/>'
            relationships += f'<Relationship Id="link{index}" Type="{_LINK_NAMESPACE}/worksheet" Target="{part_path}"/>'
        if share_text:
            string_items = "".join(
                f"<si><t>{escape(text)}</t></si>" for text in shared_strings
            )
            archive.writestr(
                "xl/text.xml", f'<sst xmlns="{_SHEET_NAMESPACE}">{string_items}</sst>'
            )
            relationships += f'<Relationship Id="text" Type="{_LINK_NAMESPACE}/sharedStrings" Target="/xl/text.xml"/>'
        workbook_xml = f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_LINK_NAMESPACE}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
    return buffer.getvalue()


def _standard_rule_rows() -> list[dict]:
    return [
        {
            "id_concepto_ctrl": concept,
            "margin_side": STANDARD_RULES.sides.get(concept),
            "wide_column": STANDARD_RULES.wide_columns.get(concept),
            "ledger_removed": concept in STANDARD_RULES.removed_from_ledger,
        }
        for concept in sorted(
            {*STANDARD_RULES.sides, *STANDARD_RULES.removed_from_ledger}
        )
    ]


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing values become null."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    typed_rows = [
        {
            key: (
                Decimal(value)
                if key in decimal_columns and value is not None
                else value
            )
            for key, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(data_dir: Path, **rows_by_table: list[dict] | None) -> str:
    """Write the input tables as Parquet, skipping any passed as None.

    Unspecified tables are written empty, except `concept_rules`, which defaults to the standard rules.
    """
    rows_by_table.setdefault("concept_rules", _standard_rule_rows())
    for name in SCHEMAS:
        if rows_by_table.get(name, []) is not None:
            pq.write_table(
                arrow_table(name, rows_by_table.get(name, [])),
                data_dir / f"{name}.parquet",
            )
    return str(data_dir)
