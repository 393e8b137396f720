"""DuckDB reference queries that compute the settlement jobs' expected results from the input tables."""

from sparkspread.functions.sql import (
    parse_timestamp_strict,
    is_decimal_number,
    parse_point_amount,
    row_total,
)
from sparkspread.sources.schemas import (
    HOURLY_COLUMNS,
    TRADE_AMOUNTS,
    TRADE_COLUMNS,
    TRADE_TIMES,
)

TECHNOLOGY_IN_SCOPE = (
    "id_tecnologia IN ('BP', 'BX', 'CI', 'EB', 'GN', 'HN', 'LN', 'NC')"
)
_COMPANY_IN_SCOPE = "id_grupo_empresarial IN ('EMPRESA1', 'EMPRESA2', 'EMPRESA3')"
_IN_SCOPE = f"{TECHNOLOGY_IN_SCOPE} AND {_COMPANY_IN_SCOPE}"
_IS_EXCLUDED_MARKET = "id_mercado_electrico IN ('Energia SEIE', 'G. Potencia SEIE')"
_TRADE_COLUMN_LIST = ", ".join(TRADE_COLUMNS)
_AMOUNTS_AS_DOUBLE = ", ".join(f"{name}::DOUBLE AS {name}" for name in TRADE_AMOUNTS)

NET_SUMS = (
    "coalesce(sum(euros), 0)::DOUBLE AS euros, coalesce(sum(mwh), 0)::DOUBLE AS mwh"
)


def net_amounts_sql(trades: str = "market_settlements") -> str:
    """Build a subquery that adds the month, net euros and net MWh to each trade."""
    return f"""(
        SELECT *, strftime({parse_timestamp_strict("fc_periodo")}, '%Y%m') AS version_ym,
               i_v_tot::DECIMAL(30, 6) + i_c_tot AS euros, q_v_tot::DECIMAL(30, 6) + q_c_tot AS mwh
        FROM {trades})"""


def _unpivot_measures_sql(trades: str = "market_settlements") -> str:
    return f"""(
        SELECT *, 'EUROS' AS id_unidad, euros AS net FROM {net_amounts_sql(trades)}
        UNION ALL SELECT *, 'MWH', mwh FROM {net_amounts_sql(trades)})"""


def _monthly_settlements_sql(trades: str) -> str:
    return f"""
        WITH kept AS (SELECT * FROM {_unpivot_measures_sql(trades)} WHERE {_IN_SCOPE} AND net <> 0),
        paid AS (
            SELECT DISTINCT id_mercado_electrico AS market FROM kept
            WHERE id_unidad = 'EUROS' AND ({_IS_EXCLUDED_MARKET}) IS NOT TRUE)
        SELECT version_ym, id_upr, id_grupo_empresarial, id_tecnologia,
               id_mercado_electrico AS id_concepto_ctrl, id_unidad, sum(net) AS valor
        FROM kept JOIN paid ON market IS NOT DISTINCT FROM id_mercado_electrico
        GROUP BY ALL"""


EXACT_MONTHLY_SETTLEMENTS = _monthly_settlements_sql("market_settlements")
MONTHLY_SETTLEMENTS = (
    f"SELECT * REPLACE (valor::DOUBLE AS valor) FROM ({EXACT_MONTHLY_SETTLEMENTS})"
)

CONTRACT_MONTHS = f"""
    SELECT version_ym, {", ".join(TRADE_COLUMNS[1:])}, id_unidad, sum(net)::DOUBLE AS valor
    FROM {_unpivot_measures_sql()} WHERE {_IN_SCOPE} AND net <> 0 GROUP BY ALL"""

CODE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS code_value, count(*) AS n_rows FROM market_settlements GROUP BY ALL"
    for name in (
        "fc_periodo",
        "id_tecnologia",
        "id_mercado_electrico",
        "id_grupo_empresarial",
    )
)

FILTER_AUDIT = f"""
    WITH classified AS (
        SELECT *, CASE WHEN net IS NULL THEN 'null_net' WHEN net = 0 THEN 'zero_net'
                       WHEN ({TECHNOLOGY_IN_SCOPE}) IS NOT TRUE THEN 'technology'
                       WHEN ({_COMPANY_IN_SCOPE}) IS NOT TRUE THEN 'company'
                       WHEN {_IS_EXCLUDED_MARKET} THEN 'excluded_market' END AS failed
        FROM {_unpivot_measures_sql()}),
    paid AS (
        SELECT DISTINCT id_mercado_electrico AS market, 'kept' AS kept FROM classified
        WHERE id_unidad = 'EUROS' AND failed IS NULL)
    SELECT id_unidad, coalesce(failed, kept, 'unpaid_market') AS outcome, count(*) AS n_rows,
           coalesce(sum(net), 0)::DOUBLE AS net_total
    FROM classified LEFT JOIN paid ON market IS NOT DISTINCT FROM id_mercado_electrico GROUP BY ALL"""

HOURLY_GAPS = f"""
    SELECT fc_periodo, id_upr, id_mercado_electrico, daily::DOUBLE AS daily_mwh, hourly::DOUBLE AS hourly_mwh,
           (daily - hourly)::DOUBLE AS gap_mwh, list_count([{", ".join(HOURLY_COLUMNS)}])::INTEGER AS n_hours
    FROM (SELECT *, {row_total(["q_v_tot", "q_c_tot"])} AS daily, {row_total(HOURLY_COLUMNS)} AS hourly
          FROM market_settlements)
    WHERE daily <> hourly"""

_REVENUE_2018 = f"""(
    SELECT * FROM {net_amounts_sql()}
    WHERE {_IN_SCOPE} AND version_ym LIKE '2018%' AND id_upr IS NOT NULL AND NOT {_IS_EXCLUDED_MARKET} AND euros <> 0)"""

TECHNOLOGY_REVENUE = f"""
    SELECT id_tecnologia, sum(euros)::DOUBLE AS valor,
           row_number() OVER (ORDER BY sum(euros) DESC, id_tecnologia)::INTEGER AS rank_no
    FROM {_REVENUE_2018} GROUP BY id_tecnologia"""

CONCEPT_REVENUE = f"""
    SELECT strptime(version_ym, '%Y%m')::DATE AS month_start, id_mercado_electrico AS id_concepto_ctrl,
           sum(euros)::DOUBLE AS valor
    FROM {_REVENUE_2018} WHERE id_mercado_electrico <> '' GROUP BY ALL HAVING abs(sum(euros)) < 1000000000"""

PSEUDONYMISED_TRADES = f"""
    SELECT fc_periodo, (SELECT min(alias_upr) FROM unit_aliases a WHERE a.id_upr = s.id_upr) AS alias_upr,
           id_grupo_empresarial, id_tecnologia, id_mercado_electrico, {_AMOUNTS_AS_DOUBLE}
    FROM market_settlements s"""

MONTHLY_TOTALS = f"""
    SELECT version_ym, id_upr, id_grupo_empresarial, id_tecnologia, id_mercado_electrico, {NET_SUMS},
           count(*) AS n_rows
    FROM {net_amounts_sql()} WHERE {_IN_SCOPE} GROUP BY ALL"""

CURRENT_TRADES = f"""
    WITH dated AS (SELECT *, {parse_timestamp_strict("fc_extraccion")} AS extracted FROM {net_amounts_sql()}),
    latest AS (
        SELECT * FROM dated QUALIFY extracted IS NOT DISTINCT FROM max(extracted) OVER (PARTITION BY {_TRADE_COLUMN_LIST}))
    SELECT {_TRADE_COLUMN_LIST}, extracted::DATE AS extracted_on, count(*) AS n_rows, {NET_SUMS} FROM latest GROUP BY ALL"""

REFRESHED_MONTHS = f"""
    WITH dated AS (SELECT *, {parse_timestamp_strict("fc_carga")} AS loaded FROM {net_amounts_sql()}),
    kept AS (
        SELECT *, coalesce(loaded = (SELECT max(loaded) FROM dated), false) AS is_new FROM dated WHERE {_IN_SCOPE}),
    touched AS (SELECT * FROM kept QUALIFY bool_or(is_new) OVER (PARTITION BY version_ym))
    SELECT version_ym, id_upr, coalesce(sum(euros) FILTER (NOT is_new), 0)::DOUBLE AS euros_before,
           coalesce(sum(euros), 0)::DOUBLE AS euros_after, count(*) FILTER (is_new) AS n_new_rows
    FROM touched GROUP BY ALL"""


def _file_lines_sql(files: str = "settlement_files") -> str:
    """Build a subquery of file lines and their unquoted fields. In ISO-8859-1, each byte equals its code point."""
    return rf"""(
        WITH texts AS (
            SELECT file_id, array_to_string(
                [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], '') AS text
            FROM {files} WHERE octet_length(file_bytes) > 0),
        pieces AS (SELECT file_id, string_split(replace(text, e'\r\n', e'\n'), e'\n') AS lines FROM texts),
        lines AS (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM pieces)
        SELECT *, [if(piece LIKE '"%"', replace(piece[2:-2], '""', '"'), piece)
                   FOR piece IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
        FROM lines)"""


def _data_lines_sql(files: str = "settlement_files") -> str:
    return f"(SELECT * FROM {_file_lines_sql(files)} WHERE line_no > 1 AND line <> '')"


def delivered_trades_sql(files: str = "settlement_files") -> str:
    """Build a subquery that parses each data line into typed daily trade columns."""
    columns = ", ".join(
        (
            f"{parse_point_amount(f'fields[{position}]')} AS {name}"
            if name in TRADE_AMOUNTS
            else f"nullif(coalesce(fields[{position}], ''), 'NA') AS {name}"
        )
        for position, name in enumerate(
            (*TRADE_COLUMNS, *TRADE_AMOUNTS, *TRADE_TIMES), start=1
        )
    )
    return f"(SELECT file_id, line_no, {columns} FROM {_data_lines_sql(files)})"


DELIVERED_TRADES = (
    f"SELECT * REPLACE ({_AMOUNTS_AS_DOUBLE}) FROM {delivered_trades_sql()}"
)

EXACT_MONTHLY_SETTLEMENTS_FROM_FILES = _monthly_settlements_sql(delivered_trades_sql())
MONTHLY_SETTLEMENTS_FROM_FILES = f"SELECT * REPLACE (valor::DOUBLE AS valor) FROM ({EXACT_MONTHLY_SETTLEMENTS_FROM_FILES})"

QUARANTINED_LINES = f"""
    SELECT file_id, line_no,
           CASE WHEN len(fields) < 39 THEN 'short' WHEN len(fields) > 39 THEN 'long'
                WHEN {parse_timestamp_strict("fields[1]")} IS NULL THEN 'date'
                WHEN len([1 FOR text IN fields[10:13]
                          IF text <> '' AND text <> 'NA' AND NOT {is_decimal_number("text")}]) > 0 THEN 'amount'
           END AS reason,
           len(fields)::INTEGER AS n_fields, line AS raw_line
    FROM {_data_lines_sql()} WHERE reason IS NOT NULL"""

PROBED_COLUMNS = f"""
    WITH taken AS (SELECT fields FROM {_data_lines_sql()} ORDER BY file_id, line_no LIMIT 1000),
    cells AS (SELECT unnest(fields) AS text, generate_subscripts(fields, 1) AS position FROM taken)
    SELECT position::INTEGER AS field_no,
           (SELECT arg_min(fields, file_id) FROM {_file_lines_sql()} WHERE line_no = 1)[position] AS column_name,
           count(*) FILTER (text NOT IN ('', 'NA')) AS n_filled,
           count(*) FILTER ({is_decimal_number("text")}) AS n_numeric,
           CASE WHEN n_filled = 0 THEN 'empty' WHEN n_filled = n_numeric THEN 'number' ELSE 'text' END AS likely_type
    FROM range(1, 40) AS positions(position) LEFT JOIN cells USING (position) GROUP BY position"""

FILE_INVENTORY = f"""
    SELECT file_id, file_name, octet_length(file_bytes) AS n_bytes, coalesce(n_lines, 0) AS n_rows,
           nullif(min(file_id) OVER (PARTITION BY file_bytes), file_id) AS copy_of
    FROM settlement_files
    LEFT JOIN (SELECT file_id, count(*) AS n_lines FROM {_data_lines_sql()} GROUP BY ALL) USING (file_id)"""
