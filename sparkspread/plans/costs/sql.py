"""DuckDB reference queries that compute the cost jobs' expected results from the input tables."""

from sparkspread.functions.sql import (
    parse_timestamp_strict,
    is_decimal_number,
    parse_point_amount,
)
from sparkspread.plans.settlements.sql import TECHNOLOGY_IN_SCOPE

EXACT_WASTE_COSTS = f"""
    SELECT strftime({parse_timestamp_strict("fc_periodo", "%d/%m/%Y")}, '%Y%m') AS version_ym, id_nodo AS id_upr,
           'NC' AS id_tecnologia, 'EMPRESA1' AS id_grupo_empresarial, 'ESPAÑA' AS id_area_sistema,
           id_cuenta AS id_concepto_ctrl, -valor AS valor, id_unidad
    FROM waste_entries WHERE id_unidad = 'EUROS' AND valor <> 0"""
WASTE_COSTS = f"SELECT * REPLACE (valor::DOUBLE AS valor) FROM ({EXACT_WASTE_COSTS})"

_BALANCES = f"""(
    WITH entries AS (
        SELECT version_ym, id_grupo_empresarial, id_upr, id_e4e_nodo, id_concepto_ctrl, id_tecnologia,
               CASE WHEN id_area_sistema = 'PORTUGAL' THEN 'PORTUGAL'
                    WHEN id_area_sistema IS NOT NULL THEN 'ESPAÑA' END AS id_area_sistema,
               id_unidad, {parse_point_amount("valor")} AS amount
        FROM ledger_balances LEFT JOIN concept_rules USING (id_concepto_ctrl)
        WHERE id_upr <> '' AND valor <> '' AND {TECHNOLOGY_IN_SCOPE} AND ledger_removed IS NOT TRUE)
    SELECT * EXCLUDE (amount), if(bool_or(amount IS NULL), NULL, sum(amount)) AS balance
    FROM entries GROUP BY ALL)"""

EXACT_LEDGER_COSTS = f"""
    SELECT version_ym, id_upr, id_tecnologia, id_grupo_empresarial, id_area_sistema, id_concepto_ctrl,
           if(version_ym IS NULL OR id_concepto_ctrl IS NULL, balance,
              coalesce(balance - lag(balance) OVER run, balance)) AS valor,
           id_unidad
    FROM {_BALANCES}
    WINDOW run AS (
        PARTITION BY version_ym[:4], id_upr, id_concepto_ctrl
        ORDER BY version_ym, id_grupo_empresarial, id_e4e_nodo, id_tecnologia, id_area_sistema, id_unidad)"""
LEDGER_COSTS = f"SELECT * REPLACE (valor::DOUBLE AS valor) FROM ({EXACT_LEDGER_COSTS})"

_EXACT_ACCOUNT_MONTHS = f"""
    SELECT *, if(id_concepto_ctrl IS NULL, balance, coalesce(balance - lag(balance) OVER account, balance)) AS monthly
    FROM {_BALANCES} WHERE version_ym IS NOT NULL
    WINDOW account AS (
        PARTITION BY version_ym[:4], id_grupo_empresarial, id_upr, id_e4e_nodo, id_concepto_ctrl,
                     id_tecnologia, id_area_sistema, id_unidad
        ORDER BY version_ym)"""
ACCOUNT_MONTHS = f"""
    SELECT * REPLACE (balance::DOUBLE AS balance, monthly::DOUBLE AS monthly) FROM ({_EXACT_ACCOUNT_MONTHS})"""

LEDGER_GAPS = f"""
    SELECT version_ym[:4]::INTEGER AS ledger_year, id_upr, id_concepto_ctrl,
           min(version_ym[5:])::INTEGER AS first_month, max(version_ym[5:])::INTEGER AS last_month,
           (last_month - first_month + 1 - count(DISTINCT version_ym))::INTEGER AS n_missing,
           count(DISTINCT id_e4e_nodo) + bool_or(id_e4e_nodo IS NULL)::INTEGER AS n_subaccounts,
           count(*) FILTER (NOT {is_decimal_number("valor")}) AS n_unreadable
    FROM ledger_balances
    WHERE id_upr <> '' AND valor <> '' AND regexp_full_match(version_ym, '[0-9]{{6}}')
      AND version_ym[5:] BETWEEN '01' AND '12'
    GROUP BY 1, 2, 3 HAVING n_missing > 0 OR n_subaccounts > 1 OR n_unreadable > 0"""

METHOD_DRIFT = f"""
    SELECT version_ym[:4] AS ledger_year, id_upr, id_concepto_ctrl, coalesce(sum(valor), 0)::DOUBLE AS by_run,
           coalesce(sum(monthly), 0)::DOUBLE AS by_account,
           sum(coalesce(valor, -monthly, 0))::DOUBLE AS drift
    FROM (({EXACT_LEDGER_COSTS}) UNION ALL BY NAME ({_EXACT_ACCOUNT_MONTHS}))
    WHERE version_ym IS NOT NULL GROUP BY ALL HAVING drift <> 0"""
