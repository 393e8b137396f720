"""Small tables of edge cases: nulls, blanks, whitespace padding, ties, duplicates and malformed text.

All data is synthetic and generated with a fixed seed.
"""

import random

from sparkspread.sources.schemas import HOURLY_COLUMNS, TRADE_AMOUNTS
from tests.builders import file_rows, settlement_text, trade_line

_TIMES = [
    *(
        f"{day:02d}/{month:02d}/{year} 00:00:00"
        for day in (1, 28)
        for month in (1, 2, 12)
        for year in (2017, 2018)
    ),
    "31/12/2018 23:59:59",
    "29/02/2016 12:00:00",
    "29/02/2018 00:00:00",
    "01/01/2018 24:00:00",
    "1/1/2018 00:00:00",
    "01/01/2018 00:00:00 ",
    "01/01/2018",
    "",
    None,
]
_DECIMAL_POINT_STRINGS = [
    "12.5",
    "-12.5",
    "0",
    "-0.75",
    "100",
    " 3 ",
    "1e+05",
    "2.5E-1",
    "+4",
    ".5",
    "7.",
    "0.125",
]
_BAD_NUMBERS = [
    "",
    " ",
    "NA",
    "-",
    "1.234,56",
    "1e",
    "NaN",
    "Infinity",
    "0x10",
    "1 000",
    "5d",
    None,
]
_CENTS = ["0", "0", "5", "-5", "12.34", "-0.01", "999999999.99", None]
_VALUES_BY_COLUMN = {
    "fc_periodo": _TIMES,
    "fc_extraccion": _TIMES[10:],
    "fc_carga": _TIMES,
    "version_ym": [
        "201712",
        "201801",
        "201801",
        "201802",
        "201802",
        "201804",
        "201813",
        " 201801",
        "2018",
        "NA",
        None,
    ],
    "id_upr": ["U1", "U1", "U1", "U2", "U2", "Ñ3", "u1", " U1 ", "NA", "", None],
    "id_grupo_empresarial": ["EMPRESA1"] * 6
    + ["EMPRESA2", "EMPRESA3", "EMPRESA9", "EMPRESA1 ", "", None],
    "id_tecnologia": ["NC"] * 4 + ["GN"] * 3 + ["BX", "nc", " GN", "NA", None],
    "id_mercado_electrico": [
        "M. Diario",
        "M. Diario",
        "Banda",
        "Energia SEIE",
        "Energía SEIE",
        "",
        None,
    ],
    "id_contrato_bilateral": ["", "", None, 'a;"b"'],
    "id_concepto_ctrl": [
        "ATR",
        "ATR",
        "OTROS",
        "Otros",
        " Banda",
        "M. Diario",
        "SERV_GEST_RES",
        "a`b",
        "NA",
        None,
    ],
    "id_e4e_nodo": ["a", "a", "b", "B", "", None],
    "id_area_sistema": ["ESPAÑA", "ESPAÑA", "PORTUGAL", "Portugal", "NA", "", None],
    "id_unidad": ["EUROS"] * 4 + ["MWH"] * 3 + [" MWH", "KG", None],
    "cost_source": ["ledger", "waste", " waste ", "NA"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table except the workbooks and the concept rules."""
    rng = random.Random(seed)

    def generate_rows(n_rows: int, **choices: list) -> list[dict]:
        rows = [
            {
                name: rng.choice(values)
                for name, values in (_VALUES_BY_COLUMN | choices).items()
            }
            for _ in range(n_rows)
        ]
        return rows + rows[: n_rows // 10]

    def format_dirty_line(row: dict) -> str:
        fields = {name: "NA" if value is None else value for name, value in row.items()}
        for name, text in fields.items():
            if '"' in text or rng.random() < 0.3:
                fields[name] = '"' + text.replace('"', '""') + '"'
        line = trade_line(**fields)
        return rng.choice(
            [line] * 8 + [line + ";1", line.rstrip(";"), line[:30], "", " ", ";"]
        )

    def generate_settlement_file(n_rows: int, line_end: str) -> bytes:
        amounts = dict.fromkeys(
            TRADE_AMOUNTS, _DECIMAL_POINT_STRINGS * 4 + _BAD_NUMBERS
        )
        return settlement_text(
            *map(format_dirty_line, generate_rows(n_rows, **amounts)), line_end=line_end
        )

    stage_amounts = (
        [text.replace(".", ",") for text in _DECIMAL_POINT_STRINGS] * 3
        + _DECIMAL_POINT_STRINGS
        + _BAD_NUMBERS
    )
    trades = generate_rows(
        600, **dict.fromkeys((*TRADE_AMOUNTS, *HOURLY_COLUMNS[:2]), _CENTS)
    )
    unpaid_trades = generate_rows(
        30,
        id_mercado_electrico=["Interno"],
        q_v_tot=["3"],
        q_c_tot=["0"],
        i_v_tot=["0"],
        i_c_tot=["0"],
    )
    duplicate_content = generate_settlement_file(60, "\r\n")
    files = file_rows(
        b"",
        duplicate_content,
        settlement_text(),
        generate_settlement_file(90, "\n"),
        duplicate_content,
        duplicate_content,
        b"",
    )
    files[4]["file_name"] = files[1]["file_name"]
    plant_months = generate_rows(
        300,
        version_ym=[201711, 201712, 201801, 201803, 201813],
        id_upr=["U1"] * 8
        + ["u1", "Ñ", "", "a;b", 'say "x"', "two\nlines", " pad "]
        + [f"P{n}" for n in range(20)],
        id_tecnologia=["NC", "NC", "EB", "GN", "GN", "BX", "LN", "nc"],
        power_mwh=["100.10", "100.20", "100.30", "100.20", "250", "-0.50", "0", None],
        otros=[None, None, -5, 0, 900],
        m_diario=[None, 40, 40, 700, 5_000],
        vcf=[None, 3],
    )
    return {
        "market_settlements": trades + unpaid_trades,
        "ledger_balances": generate_rows(
            600, valor=_DECIMAL_POINT_STRINGS * 4 + _BAD_NUMBERS
        ),
        "waste_entries": generate_rows(
            80,
            fc_periodo=[
                "31/01/2018",
                "28/02/2018",
                "30/02/2018",
                "1/1/2018",
                "31/01/2018 00:00:00",
                "",
                None,
            ],
            id_nodo=_VALUES_BY_COLUMN["id_upr"],
            id_cuenta=_VALUES_BY_COLUMN["id_concepto_ctrl"],
            valor=_CENTS,
        ),
        "settlement_files": files,
        "unit_aliases": generate_rows(
            10, id_upr=["U1", "U2", "", "U9"], alias_upr=["B", "a", "", None]
        ),
        "stage_market": generate_rows(700, valor=stage_amounts)
        + generate_rows(10, valor=["1"], id_upr=["no costs"]),
        "stage_costs": generate_rows(400, valor=stage_amounts),
        "plant_months": [
            row | {"row_id": row_id, "atr": -rng.randrange(1_000)}
            for row_id, row in enumerate(plant_months, start=-5)
        ],
    }
