"""DuckDB reference queries for the final results of the streaming jobs, computed over the full input tables.

The monthly settlement and ledger account jobs produce the same results as their batch versions and reuse their SQL.
"""

from sparkspread.functions.sql import parse_timestamp_strict
from sparkspread.plans.exploration.sql import COST_LINES
from sparkspread.plans.margin.sql import KEYS_NOT_NULL, STAGES
from sparkspread.plans.settlements.sql import (
    NET_SUMS,
    delivered_trades_sql,
    net_amounts_sql,
)

DISTINCT_TRADE_TOTALS = f"""
    SELECT version_ym, id_upr, count(*) AS n_rows, {NET_SUMS}
    FROM {net_amounts_sql("(SELECT DISTINCT * FROM market_settlements)")} GROUP BY ALL"""

_DISTINCT_FILES = "(SELECT min(file_id) AS file_id, file_bytes FROM settlement_files GROUP BY file_name, file_bytes)"

COMPANY_DAYS = f"""
    SELECT ({parse_timestamp_strict("fc_periodo")})::DATE AS trade_day, id_grupo_empresarial, count(*) AS n_rows, {NET_SUMS}
    FROM {net_amounts_sql(delivered_trades_sql(_DISTINCT_FILES))} GROUP BY ALL"""

PLANT_MARGINS = f"""{STAGES},
    feeds AS (
        SELECT * FROM market UNION ALL BY NAME SELECT * REPLACE ('EUROS' AS id_unidad) FROM costs)
    SELECT version_ym, id_upr, id_tecnologia,
           sum(if(id_unidad = 'EUROS' AND margin_side = 'market', whole, 0))::BIGINT AS revenue,
           sum(if(id_unidad = 'EUROS' AND margin_side = 'cost', whole, 0))::BIGINT AS costs,
           revenue + costs AS integral_margin,
           (sum(coalesce(amount, 0)) FILTER (id_unidad = 'MWH'))::DOUBLE AS power_mwh
    FROM feeds LEFT JOIN concept_rules USING (id_concepto_ctrl)
    WHERE id_grupo_empresarial = 'EMPRESA1' AND {KEYS_NOT_NULL} GROUP BY 1, 2, 3"""

RIVAL_ESTIMATES = f"""{STAGES},
    production AS (
        SELECT version_ym, id_upr, id_tecnologia, id_grupo_empresarial, coalesce(sum(amount), 0)::DOUBLE AS power_mwh
        FROM market WHERE id_unidad = 'MWH' AND id_grupo_empresarial IN ('EMPRESA2', 'EMPRESA3') AND {KEYS_NOT_NULL}
        GROUP BY ALL)
    SELECT production.*, intercept + slope * power_mwh AS estimated_cost
    FROM production LEFT JOIN ({COST_LINES}) USING (id_tecnologia)"""
