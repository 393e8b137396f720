"""DuckDB reference queries that compute the exploration jobs' expected results from the input tables."""

from sparkspread.functions.sql import parse_timestamp_strict, row_total
from sparkspread.study import CONCEPT_COLUMNS, COST_COLUMNS

TOTALS = f"""
    WITH totals AS (
        SELECT row_id, version_ym, id_upr, id_tecnologia, {row_total(COST_COLUMNS)} AS cost,
               {row_total(CONCEPT_COLUMNS)} AS integral_margin, coalesce(power_mwh, 0) AS exact_power,
               exact_power::DOUBLE AS power,
               list_position(['NC', 'EB', 'BX', 'BP', 'GN', 'CI', 'HN', 'LN'], id_tecnologia) AS num_tech
        FROM plant_months)"""


def _inliers_sql(*columns: str) -> str:
    is_inlier = " AND ".join(
        f"abs({name} - avg({name}) OVER ()) < 2 * stddev_pop({name}) OVER ()"
        for name in columns
    )
    return f"(SELECT * FROM totals WHERE num_tech IS NOT NULL QUALIFY {is_inlier})"


TRIMMED = f"""{TOTALS},
    trimmed AS (
        SELECT * FROM {_inliers_sql("version_ym", "power", "cost", "num_tech")}
        WHERE power > 0 AND cost < 0 AND num_tech NOT IN (3, 4))"""

PLANT_TOTALS = f"""{TOTALS}
    SELECT row_id, version_ym, id_upr, id_tecnologia, cost AS integral_costs, integral_margin, power,
           cost / nullif(power, 0) AS unit_cost
    FROM totals"""

MARGIN_EXTREMES = f"{TOTALS} " + " UNION ALL ".join(
    f"""SELECT '{side}' AS side, row_number() OVER (ORDER BY integral_margin {direction}, row_id)::INTEGER AS rank_no,
               row_id, version_ym, id_upr, id_tecnologia, power, integral_margin
        FROM totals QUALIFY rank_no <= {k}"""
    for side, direction, k in (("highest", "DESC", 5), ("lowest", "ASC", 3))
)

MARGIN_EVOLUTION = f"""{TOTALS},
    months AS (SELECT id_upr, version_ym, sum(integral_margin)::BIGINT AS integral_margin FROM totals GROUP BY ALL)
    SELECT *, integral_margin - lag(integral_margin) OVER (PARTITION BY id_upr ORDER BY version_ym) AS margin_change,
           sum(integral_margin) OVER (PARTITION BY id_upr, version_ym // 100 ORDER BY version_ym)::BIGINT AS margin_ytd
    FROM months"""

TYPICAL_MARGINS = f"""{TOTALS}
    SELECT row_id, num_tech, power, integral_margin FROM {_inliers_sql("power", "integral_margin", "num_tech")}
    ORDER BY integral_margin, row_id OFFSET 1"""


def _outlier_pass_cte(number: int) -> str:
    is_outlier = " OR ".join(
        f"""(min({name}) OVER alive < max({name}) OVER alive
             AND abs({name} - avg({name}) OVER alive) >= 2 * stddev_pop({name}) OVER alive)"""
        for name in ("integral_margin", "power")
    )
    return f"""pass{number} AS (
        SELECT * REPLACE (coalesce(dropped_in, CASE WHEN {is_outlier} THEN {number} END) AS dropped_in)
        FROM pass{number - 1} WINDOW alive AS (PARTITION BY dropped_in))"""


OUTLIER_PASSES = f"""{TOTALS},
    pass0 AS (SELECT row_id, integral_margin, power, NULL::INTEGER AS dropped_in FROM totals),
    {", ".join(map(_outlier_pass_cte, range(1, 6)))}
    SELECT * FROM pass5"""

_MEASURES = ("version_ym", *CONCEPT_COLUMNS, "power_mwh")

# Append an all-null row so every column pair has a result row, even when the table is empty.
CORRELATIONS = f"""
    WITH cells AS (
        SELECT row_id, unnest({list(_MEASURES)}) AS name, unnest([{", ".join(_MEASURES)}]::DOUBLE[]) AS x
        FROM (FROM plant_months UNION ALL BY NAME SELECT NULL AS row_id)),
    pairs AS (
        SELECT a.name AS column_a, b.name AS column_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
        FROM cells a JOIN cells b ON a.row_id IS NOT DISTINCT FROM b.row_id)
    SELECT column_a, column_b, count(x) AS n_pairs,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson
    FROM pairs GROUP BY ALL"""

CONCEPT_WEIGHTS = f"""
    WITH cells AS (
        SELECT {row_total(CONCEPT_COLUMNS)} AS margin, unnest({list(CONCEPT_COLUMNS)}) AS concept,
               unnest([{", ".join(f"coalesce({name}, 0)" for name in CONCEPT_COLUMNS)}]) AS euros
        FROM plant_months)
    SELECT concept, if(concept IN {COST_COLUMNS}, 'cost', 'market') AS margin_side, sum(euros)::BIGINT AS total,
           sum(abs(euros)) / nullif(sum(sum(abs(euros))) OVER (), 0) AS share,
           CASE WHEN min(euros) < max(euros) AND min(margin) < max(margin) THEN corr(euros, margin) END AS pearson
    FROM cells GROUP BY concept"""

_MONTH_START = f"({parse_timestamp_strict('version_ym::VARCHAR', '%Y%m')})::DATE"

TRIMMED_COSTS = (
    f"{TRIMMED} SELECT row_id, version_ym, num_tech, power, cost FROM trimmed"
)

TECHNOLOGY_MONTHS = f"""{TRIMMED}
    SELECT version_ym, num_tech, {_MONTH_START} AS month_start,
           sum(exact_power)::DOUBLE AS power, sum(cost)::BIGINT AS cost, count(*) AS n_rows,
           sum(cost) / sum(exact_power)::DOUBLE AS unit_cost
    FROM trimmed GROUP BY ALL"""

PLANT_SERIES = f"""{TRIMMED}
    SELECT id_upr, id_tecnologia, {_MONTH_START} AS month_start, power, cost, cost / power AS unit_cost FROM trimmed"""

TECHNOLOGY_NUMBERS = """
    WITH ordered AS (SELECT *, row_number() OVER (ORDER BY version_ym, id_upr, id_tecnologia) AS n FROM plant_months),
    firsts AS (SELECT *, min(n) OVER (PARTITION BY id_tecnologia) AS first_seen FROM ordered)
    SELECT row_id, id_tecnologia, dense_rank() OVER (ORDER BY first_seen)::INTEGER AS tech_no FROM firsts"""


def _grid_bin(expr: str) -> str:
    span = f"nullif(max({expr}) OVER () - min({expr}) OVER (), 0)"
    return f"least(coalesce(50 * ({expr} - min({expr}) OVER ()) // {span}, 0), 49)::INTEGER"


COST_POWER_GRID = f"""{TOTALS}
    SELECT *, count(*) AS n_rows FROM (
        SELECT id_tecnologia, {_grid_bin("cost::HUGEINT")} AS cost_bin,
               {_grid_bin("(exact_power * 100)::HUGEINT")} AS power_bin
        FROM totals)
    GROUP BY ALL"""

COST_LINES = f"""{TOTALS}
    SELECT id_tecnologia, count(*) AS n_rows,
           CASE WHEN min(power) < max(power) THEN regr_slope(cost, power) END AS slope,
           CASE WHEN min(power) < max(power) THEN regr_intercept(cost, power) END AS intercept,
           CASE WHEN min(power) < max(power) AND min(cost) < max(cost) THEN corr(cost, power) END AS pearson,
           sum(cost) / nullif(sum(exact_power), 0)::DOUBLE AS unit_cost
    FROM totals GROUP BY ALL"""


def _refit_cte(number: int) -> str:
    return f"""fit{number} AS MATERIALIZED (
        SELECT *, cost - intercept - slope * power AS residual,
               row_number() OVER (PARTITION BY id_tecnologia ORDER BY abs(residual) DESC, row_id) AS rank_no
        FROM (
            SELECT *, {number} AS round_no, count(*) OVER technology AS n_rows,
                   if(min(power) OVER technology < max(power) OVER technology,
                      regr_slope(cost, power) OVER technology, 0) AS slope,
                   avg(cost) OVER technology - slope * avg(power) OVER technology AS intercept
            FROM (SELECT row_id, id_tecnologia, power, cost FROM fit{number - 1} WHERE rank_no > 5)
            WINDOW technology AS (PARTITION BY id_tecnologia))
        WHERE n_rows > 10)"""


REFITTED_LINES = f"""{TOTALS},
    fit0 AS (SELECT *, 6 AS rank_no FROM totals), {", ".join(map(_refit_cte, range(1, 11)))}
    SELECT id_tecnologia, round_no, n_rows, slope, intercept, avg(residual * residual) AS mse,
           arg_min(row_id, rank_no) AS worst_row_id
    FROM ({" UNION ALL ".join(f"SELECT * FROM fit{number}" for number in range(1, 11))}) GROUP BY ALL"""
