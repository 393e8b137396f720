"""DuckDB reference queries that reproduce the margin jobs' results from the input tables."""

from sparkspread.functions.sql import (
    clean_text,
    parse_comma_amount,
    row_total,
    truncate_to_euros,
)
from sparkspread.plans.costs.sql import EXACT_LEDGER_COSTS, EXACT_WASTE_COSTS
from sparkspread.plans.settlements.sql import EXACT_MONTHLY_SETTLEMENTS
from sparkspread.sources.schemas import SCHEMAS
from sparkspread.study import CONCEPT_COLUMNS, COST_COLUMNS

KEYS_NOT_NULL = (
    "version_ym IS NOT NULL AND id_upr IS NOT NULL AND id_tecnologia IS NOT NULL"
)


def _stage_ctes(market_source: str, costs_source: str, amount_expr: str) -> str:
    """Build CTEs for the cleaned `market` and `costs` tables and the known company's `euros` and `energy` rows."""

    def select_cleaned(table: str, source: str) -> str:
        text_columns = ", ".join(
            f"{clean_text(name)} AS {name}"
            for name in SCHEMAS[table].names
            if name != "valor"
        )
        return f"SELECT {text_columns}, {amount_expr} AS amount, {truncate_to_euros(amount_expr)} AS whole FROM {source}"

    return f"""
        WITH market AS ({select_cleaned("stage_market", market_source)}), costs AS ({select_cleaned("stage_costs", costs_source)}),
        euros AS (
            SELECT * FROM (
                SELECT *, if(cost_source = 'waste', 'waste', 'ledger') AS origin FROM costs
                UNION ALL BY NAME SELECT *, 'market' AS origin FROM market WHERE id_unidad = 'EUROS')
            WHERE id_grupo_empresarial = 'EMPRESA1'),
        energy AS (SELECT * FROM market WHERE id_unidad = 'MWH' AND id_grupo_empresarial = 'EMPRESA1')"""


STAGES = _stage_ctes("stage_market", "stage_costs", parse_comma_amount("valor"))

_RAW_STAGES = _stage_ctes(
    f"({EXACT_MONTHLY_SETTLEMENTS})",
    f"""(SELECT *, 'waste' AS cost_source FROM ({EXACT_WASTE_COSTS})
         UNION ALL SELECT *, 'ledger' FROM ({EXACT_LEDGER_COSTS}))""",
    "valor",
)

_PLAUSIBLE_AMOUNT = f"CASE WHEN abs({parse_comma_amount('valor')}) < 1000000000000000 THEN {parse_comma_amount('valor')} END"

PARSED_AMOUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, version_ym, id_upr, id_concepto_ctrl, valor,
               ({_PLAUSIBLE_AMOUNT})::DOUBLE AS amount, {truncate_to_euros(_PLAUSIBLE_AMOUNT)} AS whole_amount
        FROM {table}""" for table in ("stage_costs", "stage_market")
)

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({name} IS NULL) AS n_null, count(*) FILTER (trim({name}, ' ') = '') AS n_blank,
               count(*) FILTER (trim({name}, ' ') = 'NA') AS n_na, count(DISTINCT {clean_text(name)}) AS n_distinct,
               count(*) FILTER (trim({name}, ' ') <> {name}) AS n_padded
        FROM {table}"""
    for table in ("stage_costs", "stage_market")
    for name in SCHEMAS[table].names
)

LONG_MARGIN = f"""{STAGES}
    SELECT version_ym, id_upr, id_tecnologia, id_grupo_empresarial,
           coalesce((SELECT max(id_area_sistema) FROM costs WHERE costs.id_upr = euros.id_upr), 'ESPAÑA')
               AS id_area_sistema,
           id_concepto_ctrl, whole AS valor
    FROM euros"""

AREA_LOOKUP = f"""{STAGES},
    areas AS (
        SELECT id_upr, id_area_sistema AS area, count(*) OVER (PARTITION BY id_upr) AS n FROM costs
        WHERE id_area_sistema IS NOT NULL GROUP BY 1, 2)
    SELECT id_upr, coalesce(area, 'ESPAÑA') AS id_area_sistema, coalesce(n, 0)::INTEGER AS n_areas,
           count(*) AS n_rows, count(*) FILTER (euros.id_area_sistema <> coalesce(area, 'ESPAÑA')) AS n_replaced
    FROM euros LEFT JOIN areas USING (id_upr) GROUP BY 1, 2, 3"""

_WIDE = f"""wide AS (
    SELECT * FROM (
        SELECT version_ym, id_upr, id_tecnologia,
               {", ".join(f"(sum(whole) FILTER (wide_column = '{c}'))::BIGINT AS {c}" for c in CONCEPT_COLUMNS)}
        FROM euros LEFT JOIN concept_rules USING (id_concepto_ctrl)
        WHERE {KEYS_NOT_NULL} AND id_concepto_ctrl IS NOT NULL GROUP BY ALL)
    LEFT JOIN (
        SELECT version_ym, id_upr, id_tecnologia, coalesce(sum(amount), 0)::DOUBLE AS power_mwh
        FROM energy GROUP BY ALL) USING (version_ym, id_upr, id_tecnologia))"""

WIDE_MARGIN = f"{STAGES}, {_WIDE} SELECT * FROM wide"

PLANT_MARGINS = f"""{_RAW_STAGES}, {_WIDE}
    SELECT version_ym, id_upr, id_tecnologia, power_mwh, {row_total(COST_COLUMNS)} AS integral_costs,
           {row_total(CONCEPT_COLUMNS)} AS integral_margin
    FROM wide"""

RESTARTED_OUTPUTS = f"{_RAW_STAGES}, {_WIDE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS stage_name, count(*) AS n_rows, coalesce(sum({amount_expr}), 0)::DOUBLE AS total,
               {reused} AS reused FROM {source}"""
    for name, amount_expr, source, reused in (
        ("settlements_eur", "amount", "market WHERE id_unidad = 'EUROS'", True),
        ("settlements_mwh", "amount", "market WHERE id_unidad = 'MWH'", True),
        ("waste", "amount", "costs WHERE cost_source = 'waste'", True),
        ("ledger", "amount", "costs WHERE cost_source = 'ledger'", True),
        ("integrated_margin", "whole", "euros", False),
        ("model_table", row_total(CONCEPT_COLUMNS), "wide", False),
    )
)


def _quote_csv_field(name: str) -> str:
    return rf"""if(regexp_matches({name}, '^$|[;"\r\n]'), '"' || replace({name}, '"', '""') || '"', {name})"""


EXPORTED_LINES = f"""
    SELECT row_id, concat_ws(
        ';', row_id, version_ym, {_quote_csv_field("id_upr")}, {_quote_csv_field("id_tecnologia")},
        {", ".join(f"coalesce({name}::VARCHAR, '')" for name in CONCEPT_COLUMNS)},
        coalesce(replace(power_mwh::VARCHAR, '.', ','), '')) AS csv_line
    FROM plant_months"""

CONCEPT_LISTS = f"""{STAGES},
    cells AS (
        SELECT version_ym, id_upr, id_tecnologia, id_concepto_ctrl, sum(whole)::BIGINT AS amount FROM euros
        WHERE {KEYS_NOT_NULL} AND id_concepto_ctrl IS NOT NULL GROUP BY ALL)
    SELECT version_ym, id_upr, id_tecnologia, list(id_concepto_ctrl ORDER BY id_concepto_ctrl) AS concepts,
           list(amount ORDER BY id_concepto_ctrl) AS amounts
    FROM cells GROUP BY ALL"""

CONTROL_TOTALS = f"""{STAGES},
    classified AS (
        SELECT *, origin AS source, {KEYS_NOT_NULL} AND id_concepto_ctrl IS NOT NULL AS keyed
        FROM euros LEFT JOIN concept_rules USING (id_concepto_ctrl))
    SELECT coalesce(source, 'all') AS origin, count(*) AS n_rows, count(*) - count(amount) AS n_unreadable,
           coalesce(sum(amount), 0)::DOUBLE AS exact_total, sum(whole)::BIGINT AS long_total,
           sum(if(keyed, 0, whole))::BIGINT AS null_key_total,
           sum(if(keyed AND wide_column IS NULL, whole, 0))::BIGINT AS unlisted_total,
           sum(if(keyed AND wide_column IS NOT NULL, whole, 0))::BIGINT AS wide_total
    FROM classified GROUP BY ROLLUP (source) HAVING count(*) > 0"""

CONCEPT_COVERAGE = f"""{STAGES},
    found AS (
        SELECT id_concepto_ctrl, count(*) AS n, sum(whole) AS euros FROM euros
        WHERE id_concepto_ctrl IS NOT NULL GROUP BY ALL)
    SELECT id_concepto_ctrl,
           CASE WHEN margin_side IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'missing' ELSE 'present' END AS coverage,
           margin_side, coalesce(n, 0) AS n_rows, coalesce(euros, 0)::BIGINT AS total
    FROM found FULL JOIN (SELECT * FROM concept_rules WHERE margin_side IS NOT NULL) USING (id_concepto_ctrl)"""

SOURCE_COVERAGE = f"""{STAGES},
    sources AS (
        SELECT version_ym, id_upr, id_tecnologia, origin FROM euros
        UNION ALL SELECT version_ym, id_upr, id_tecnologia, 'energy' FROM energy),
    plants AS (
        SELECT version_ym, id_upr, id_tecnologia, bool_or(origin IN ('ledger', 'waste')) AS has_costs,
               bool_or(origin = 'market') AS has_revenue, bool_or(origin = 'energy') AS has_energy
        FROM sources WHERE {KEYS_NOT_NULL} GROUP BY ALL)
    SELECT * EXCLUDE (id_upr), count(*) AS n_plants FROM plants GROUP BY ALL"""

POWER_SUMMARY = f"{STAGES} " + " UNION ALL ".join(
    f"""SELECT '{step}' AS step_name, count(x) AS n_values, avg(x) AS mean_mwh, stddev_samp(x) AS std_mwh,
               min(x) AS min_mwh, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_mwh
        FROM (SELECT {value_expr}::DOUBLE AS x FROM {source})"""
    for step, value_expr, source in (
        ("all_companies", "amount", "market WHERE id_unidad = 'MWH'"),
        ("one_company", "amount", "energy"),
        (
            "plant_month",
            "coalesce(sum(amount), 0)",
            f"energy WHERE {KEYS_NOT_NULL} GROUP BY version_ym, id_upr, id_tecnologia",
        ),
    )
)

COST_TOTALS = f"""{STAGES}
    SELECT (3 - bit_count(grouping(id_tecnologia, id_concepto_ctrl, version_ym)))::INTEGER AS detail,
           id_tecnologia, id_concepto_ctrl, version_ym, sum(whole)::BIGINT AS cost
    FROM costs JOIN concept_rules USING (id_concepto_ctrl)
    WHERE id_grupo_empresarial = 'EMPRESA1' AND margin_side = 'cost'
      AND version_ym IS NOT NULL AND id_tecnologia IS NOT NULL
    GROUP BY ROLLUP (id_tecnologia, id_concepto_ctrl, version_ym) HAVING count(*) > 0"""


def revenue_and_energy(*keys: str) -> str:
    """Build a subquery for exact market revenue and energy per key. Requires the `STAGES` CTEs."""
    return f"""(
        SELECT {", ".join(keys)},
               coalesce(sum(amount) FILTER (id_unidad = 'EUROS' AND margin_side = 'market'), 0) AS exact_revenue,
               coalesce(sum(amount) FILTER (id_unidad = 'MWH'), 0) AS exact_energy,
               exact_revenue::DOUBLE AS revenue, exact_energy::DOUBLE AS power_mwh
        FROM market LEFT JOIN concept_rules USING (id_concepto_ctrl)
        WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)} GROUP BY {", ".join(keys)})"""


CAPTURED_PRICES = f"""{STAGES}
    SELECT version_ym, id_tecnologia, revenue, power_mwh,
           CASE WHEN power_mwh > 0 THEN revenue / power_mwh END AS captured_price,
           CASE WHEN sum(exact_energy) OVER month > 0
                THEN sum(exact_revenue) OVER month / sum(exact_energy) OVER month END AS market_price
    FROM {revenue_and_energy("version_ym", "id_tecnologia")} WINDOW month AS (PARTITION BY version_ym)"""
