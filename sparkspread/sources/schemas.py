"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sparkspread.study import CONCEPT_COLUMNS

# Composite key of a trade: day, unit, agent, company, technology, legal regime, market, turbine group
# and bilateral contract.
TRADE_COLUMNS = (
    "fc_periodo",
    "id_upr",
    "id_sociedad_agente",
    "id_grupo_empresarial",
    "id_tecnologia",
    "id_rdlcn",
    "id_mercado_electrico",
    "id_grupo",
    "id_contrato_bilateral",
)
# Daily totals per trade: sales and purchases in MWh, then in euros. Purchases are negative.
TRADE_AMOUNTS = ("q_v_tot", "q_c_tot", "i_v_tot", "i_c_tot")
# Timestamps for when a trade was extracted from the market operator and when it was loaded.
TRADE_TIMES = ("fc_extraccion", "fc_carga")
HOURLY_COLUMNS = tuple(f"q_h{hour:02d}" for hour in range(1, 25))

_CENTS = DecimalType(18, 2)


def _struct_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _struct_fields(StringType(), *names)


_BINARY_FILE_SCHEMA = StructType(
    _struct_fields(LongType(), "file_id")
    + _string_fields("file_name")
    + _struct_fields(BinaryType(), "file_bytes")
)

SCHEMAS = {
    "market_settlements": StructType(
        _string_fields(*TRADE_COLUMNS)
        + _struct_fields(_CENTS, *TRADE_AMOUNTS)
        + _string_fields(*TRADE_TIMES)
        + _struct_fields(_CENTS, *HOURLY_COLUMNS)
    ),
    "ledger_balances": StructType(
        _string_fields(
            "version_ym",
            "id_grupo_empresarial",
            "id_upr",
            "id_e4e_nodo",
            "id_e4e_nodo_agrup",
            "id_concepto_ctrl",
            "de_concepto_ctrl",
            "id_tecnologia",
            "id_area_sistema",
            "id_unidad",
            "id_combustible",
            "id_central",
            "fecha_extraccion",
            "valor",
        )
    ),
    "waste_entries": StructType(
        _string_fields("fc_periodo", "id_nodo", "id_cuenta", "id_unidad")
        + _struct_fields(_CENTS, "valor")
        + _string_fields(
            "id_tipo_prevision",
            "id_periodo_contable",
            "id_combustible",
            "fc_extraccion",
        )
    ),
    "settlement_files": _BINARY_FILE_SCHEMA,
    "source_workbooks": _BINARY_FILE_SCHEMA,
    "unit_aliases": StructType(_string_fields("id_upr", "alias_upr")),
    "stage_market": StructType(
        _string_fields(
            "version_ym",
            "id_upr",
            "id_grupo_empresarial",
            "id_tecnologia",
            "id_concepto_ctrl",
            "id_unidad",
            "valor",
        )
    ),
    "stage_costs": StructType(
        _string_fields(
            "version_ym",
            "id_upr",
            "id_tecnologia",
            "id_grupo_empresarial",
            "id_area_sistema",
            "id_concepto_ctrl",
            "valor",
            "id_unidad",
            "cost_source",
        )
    ),
    "plant_months": StructType(
        _struct_fields(LongType(), "row_id")
        + _struct_fields(IntegerType(), "version_ym")
        + _string_fields("id_upr", "id_tecnologia")
        + _struct_fields(LongType(), *CONCEPT_COLUMNS)
        + _struct_fields(_CENTS, "power_mwh")
    ),
    "concept_rules": StructType(
        _string_fields("id_concepto_ctrl", "margin_side", "wide_column")
        + _struct_fields(BooleanType(), "ledger_removed")
    ),
}

# Column order shared by all monthly cost outputs.
COST_LAYOUT = tuple(
    name for name in SCHEMAS["stage_costs"].names if name != "cost_source"
)

# Maps alternative headers in some source files to their canonical upper-case column names.
HEADER_ALIASES = {"VERSION": "VERSION_YM"}
