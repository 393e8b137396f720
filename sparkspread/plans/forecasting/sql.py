"""DuckDB reference queries over the input tables for the forecasting jobs that have an exact expected result."""

from sparkspread.plans.exploration.sql import COST_LINES, TOTALS, TRIMMED
from sparkspread.plans.margin.sql import STAGES, revenue_and_energy

_SAMPLE_ORDER = "md5('42:' || row_id), row_id"
_IS_TEST = (
    f"row_number() OVER (ORDER BY {_SAMPLE_ORDER}) <= ceil(count(*) OVER () / 10)"
)
_TABLE_ORDER = "version_ym, id_upr, id_tecnologia, row_id"
_FLAGS = {
    f"is_{code.lower()}": code
    for code in ("NC", "EB", "BX", "BP", "GN", "CI", "HN", "LN")
}

_CALENDAR = f"""{TOTALS},
    calendar AS (
        SELECT *, version_ym // 100 AS version_y, version_ym % 100 AS version_m,
               dense_rank() OVER (ORDER BY version_ym)::INTEGER AS month_no,
               {", ".join(f"(id_tecnologia = '{code}')::INTEGER AS {flag}" for flag, code in _FLAGS.items())},
               arg_max(cost, (version_ym, -cost)) OVER earlier AS t1, max(version_ym) OVER earlier AS previous_ym
        FROM totals WHERE cost <= 0
        WINDOW earlier AS (
            PARTITION BY id_upr, id_tecnologia ORDER BY version_ym
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

CALENDAR_FEATURES = f"""{_CALENDAR}
    SELECT row_id, power, cost, version_y, version_m, month_no, {", ".join(_FLAGS)} FROM calendar"""

PREVIOUS_COST_OF_PLANT = f"""{_CALENDAR}
    SELECT row_id, version_ym, id_upr, id_tecnologia, cost AS t0, t1, previous_ym FROM calendar WHERE t1 IS NOT NULL"""

PREVIOUS_COST_IN_TABLE = f"""{TOTALS}
    SELECT row_id, cost AS t0, lag(cost) OVER everything AS t1, lag(row_id) OVER everything AS previous_row_id
    FROM totals WHERE cost <= 0 WINDOW everything AS (ORDER BY {_TABLE_ORDER}) QUALIFY t1 IS NOT NULL"""

SAMPLED_ROWS = f"""
    SELECT row_id, row_number() OVER (ORDER BY {_SAMPLE_ORDER})::INTEGER AS pick_no, version_ym, id_upr, id_tecnologia,
           power_mwh::DOUBLE AS power_mwh
    FROM plant_months QUALIFY pick_no <= 10"""

TRAIN_TEST_SPLIT = f"SELECT row_id, {_IS_TEST} AS is_test FROM plant_months"

FOLD_NUMBERS = f"""
    SELECT row_id, row_number() OVER everything AS row_no, ntile(5) OVER everything::INTEGER AS fold_no
    FROM plant_months WINDOW everything AS (ORDER BY {_TABLE_ORDER})"""

_FEATURES = ["power", "version_y", "version_m", "month_no", *_FLAGS, "t1"]


def _standard_score(window: str) -> str:
    return f"(raw_value - avg(raw_value) {window}) / coalesce(nullif(stddev_pop(raw_value) {window}, 0), 1)"


SCALED_FEATURES = f"""{_CALENDAR},
    split AS (SELECT *, {_IS_TEST} AS is_test FROM calendar WHERE t1 IS NOT NULL),
    cells AS (
        SELECT row_id, unnest({_FEATURES}) AS feature_name, is_test,
               unnest([{", ".join(_FEATURES)}]::DOUBLE[]) AS raw_value
        FROM split)
    SELECT *, {_standard_score("FILTER (NOT is_test) OVER (PARTITION BY feature_name)")} AS by_train,
           {_standard_score("OVER (PARTITION BY feature_name, is_test)")} AS by_side
    FROM cells"""

_BASELINES = f"""{TOTALS},
    split AS (SELECT *, {_IS_TEST} AS is_test, avg(cost) OVER () AS mean_of_all FROM totals),
    line AS (
        SELECT if(min(power) < max(power), regr_slope(cost, power), 0) AS slope,
               avg(cost) - slope * avg(power) AS intercept, avg(cost) AS training_mean
        FROM split WHERE NOT is_test),
    means AS (SELECT id_tecnologia, avg(cost) AS own_mean FROM split WHERE NOT is_test GROUP BY ALL),
    predicted AS (
        SELECT row_id, cost, mean_of_all, unnest(['line', 'technology_mean']) AS model_name,
               unnest([(SELECT intercept FROM line) + (SELECT slope FROM line) * power,
                       coalesce(own_mean, (SELECT training_mean FROM line))]) AS prediction
        FROM split LEFT JOIN means USING (id_tecnologia) WHERE is_test),
    residuals AS (SELECT *, cost - prediction AS residual FROM predicted)"""


def _percent(numerator: str, denominator: str) -> str:
    return f"round_even(100 * {numerator} / nullif({denominator}, 0), 0)::BIGINT"


BASELINE_ERRORS = f"""{_BASELINES}
    SELECT model_name, count(*) AS n_test, avg(abs(residual)) AS mae, avg(residual * residual) AS mse,
           {_percent("mae", "any_value(mean_of_all)")} AS mae_pct_all, {_percent("-mae", "avg(cost)")} AS mae_pct_test,
           {_percent("mse", "avg(cost) * avg(cost)")} AS nmse_pct
    FROM residuals GROUP BY model_name"""

RESIDUAL_BINS = f"""{_BASELINES},
    ranges AS (
        SELECT model_name, if(min(residual) = max(residual), 0.5, 0) AS margin, min(residual) - margin AS low,
               max(residual) + margin AS high
        FROM residuals WHERE residual IS NOT NULL GROUP BY model_name),
    bins AS (
        SELECT model_name, bin_no::INTEGER AS bin_no, low + bin_no * (high - low) / 50 AS bin_low,
               low + (bin_no + 1) * (high - low) / 50 AS bin_high
        FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges))
    SELECT *, (SELECT count(*) FROM residuals r
               WHERE r.model_name = bins.model_name AND residual >= bin_low AND (residual < bin_high OR bin_no = 49))
              AS n_rows
    FROM bins"""

WORST_RESIDUALS = f"""{_BASELINES}
    SELECT row_number() OVER (ORDER BY abs(residual) DESC, row_id)::INTEGER AS rank_no, row_id, cost, prediction,
           residual
    FROM residuals WHERE model_name = 'line' QUALIFY rank_no <= 5"""

SCORE_WITHOUT_LOWEST = f"""{_BASELINES},
    ranked AS (SELECT *, row_number() OVER (ORDER BY residual, row_id) AS n FROM residuals WHERE model_name = 'line')
    SELECT arg_min(row_id, n) AS skipped_row_id, count(*) FILTER (n > 1) AS n_left,
           sqrt(sum(if(n > 1, residual * residual, 0))) * 1e7 / nullif(avg(cost) * avg(cost), 0) AS score_left,
           sqrt(sum(residual * residual)) * 1e7 / nullif(avg(cost) * avg(cost), 0) AS score_all
    FROM ranked"""


def _brute_force_knn_sql(table: str, join_condition: str, k: int) -> str:
    """Build a k-nearest-neighbours CTE by self-joining `table` on `join_condition`. Slow, but easy to verify."""
    return f"""neighbours AS (
        SELECT q.*, p.cost AS their_cost,
               10000 * ((q.version_ym - p.version_ym) ** 2 + (q.num_tech - p.num_tech) ** 2)
                   + (100 * (q.exact_power - p.exact_power))::DOUBLE ** 2 AS squared_cents,
               row_number() OVER (PARTITION BY q.row_id ORDER BY squared_cents, p.row_id) AS rank_no
        FROM {table} q JOIN {table} p ON {join_condition} QUALIFY rank_no <= {k})"""


KNN_MEANS = f"""{TRIMMED},
    split AS (SELECT *, {_IS_TEST} AS is_test FROM trimmed), {_brute_force_knn_sql("split", "q.is_test > p.is_test", 15)}
    SELECT row_id, cost, avg(their_cost) AS prediction, sqrt(max(squared_cents)) / 100 AS reach
    FROM neighbours GROUP BY ALL"""

NEIGHBOUR_COUNT_ERRORS = f"""{TRIMMED},
    folded AS (
        SELECT row_id, version_ym, num_tech, exact_power, cost, ntile(5) OVER (ORDER BY {_TABLE_ORDER}) AS fold_no
        FROM trimmed),
    {_brute_force_knn_sql("folded", "q.fold_no <> p.fold_no", 49)},
    predicted AS (
        SELECT k, fold_no, row_id, cost, avg(their_cost) AS prediction
        FROM neighbours JOIN range(3, 50) AS grid(k) ON rank_no <= k GROUP BY ALL),
    folds AS (SELECT k, fold_no, avg(abs(cost - prediction)) AS mae FROM predicted GROUP BY ALL)
    SELECT k::INTEGER AS k, avg(mae) AS cv_mae, row_number() OVER (ORDER BY round(cv_mae, 6), k) = 1 AS is_best
    FROM range(3, 50) AS grid(k) LEFT JOIN folds USING (k) GROUP BY k"""

COMPETITOR_MARGINS = f"""{STAGES},
    companies AS {revenue_and_energy("version_ym", "id_grupo_empresarial", "id_tecnologia")},
    known_costs AS (
        SELECT version_ym, id_grupo_empresarial, id_tecnologia, coalesce(sum(amount), 0)::DOUBLE AS cost
        FROM costs JOIN concept_rules USING (id_concepto_ctrl)
        WHERE margin_side = 'cost' AND id_grupo_empresarial = 'EMPRESA1' GROUP BY ALL),
    unit_costs AS (
        SELECT version_ym, id_tecnologia, cost / power_mwh AS unit_cost
        FROM known_costs NATURAL JOIN companies WHERE power_mwh > 0)
    SELECT version_ym, id_grupo_empresarial, id_tecnologia, revenue, power_mwh, unit_cost,
           unit_cost * power_mwh AS estimated_cost, revenue + estimated_cost AS estimated_margin
    FROM companies LEFT JOIN unit_costs USING (version_ym, id_tecnologia) WHERE id_grupo_empresarial <> 'EMPRESA1'"""

COMPETITOR_PLANT_MARGINS = f"""{STAGES}
    SELECT version_ym, id_upr, id_tecnologia, id_grupo_empresarial, revenue, power_mwh,
           intercept + slope * power_mwh AS estimated_cost, revenue + estimated_cost AS estimated_margin
    FROM {revenue_and_energy("version_ym", "id_upr", "id_tecnologia", "id_grupo_empresarial")}
    LEFT JOIN ({COST_LINES}) USING (id_tecnologia) WHERE id_grupo_empresarial IN ('EMPRESA2', 'EMPRESA3')"""

BACKTESTED_LINES = f"""{STAGES},
    booked AS (
        SELECT version_ym, id_upr, id_tecnologia, id_grupo_empresarial, sum(coalesce(amount, 0)) AS cost FROM costs
        WHERE id_concepto_ctrl IN (SELECT id_concepto_ctrl FROM concept_rules WHERE margin_side = 'cost') GROUP BY ALL),
    produced AS (
        SELECT version_ym, id_upr, id_tecnologia, id_grupo_empresarial, sum(coalesce(amount, 0)) AS mwh FROM market
        WHERE id_unidad = 'MWH' GROUP BY ALL),
    scored AS (
        SELECT *, intercept + slope * mwh AS estimate
        FROM booked NATURAL JOIN produced JOIN ({COST_LINES}) USING (id_tecnologia)
        WHERE slope IS NOT NULL AND id_grupo_empresarial IN ('EMPRESA1', 'EMPRESA2', 'EMPRESA3'))
    SELECT id_grupo_empresarial, id_tecnologia, count(*) AS n_scored, sum(cost)::DOUBLE AS booked_cost,
           sum(estimate) AS estimated_cost, avg(abs(cost - estimate)) AS mae, avg((cost - estimate) ^ 2) AS mse
    FROM scored GROUP BY ALL"""
