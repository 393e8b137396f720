"""Synthetic data for a fleet of plants whose costs scale with production, including some edge-case rows."""

import random
from collections.abc import Iterator
from itertools import accumulate, groupby

from sparkspread.study import TECHNOLOGIES
from tests.awkward import generate_edge_case_tables
from tests.builders import balance, market_row, plant_month, trade_row

_EUROS_PER_MWH = dict(zip(TECHNOLOGIES, (15, 8, 10, 10, 50, 35, 40, 25))) | {"nc": 15}
_MONTHS = [100 * year + month for year in (2017, 2018) for month in range(1, 13)]


def _generate_plant_months(rng: random.Random, plant_ids: range) -> Iterator[dict]:
    """Yield each plant's monthly rows in chronological order, randomly omitting a few months."""
    for plant_id in plant_ids:
        technology = rng.choice(list(_EUROS_PER_MWH))
        base_power = rng.lognormvariate(10, 0.8)
        for month in _MONTHS:
            power = round(base_power * rng.uniform(0.4, 1.6))
            cost = -round(power * _EUROS_PER_MWH[technology] * rng.gauss(1, 0.1))
            if rng.random() > 0.03:
                yield plant_month(
                    0,
                    cost,
                    power,
                    version_ym=month,
                    id_upr=f"P{plant_id}",
                    id_tecnologia=technology,
                )


def _build_raw_sources(plant_months: list[dict]) -> tuple[list[dict], list[dict]]:
    """Build a trade and a year-to-date balance for each plant-month."""
    trades, balances = [], []
    for _, group in groupby(
        plant_months, lambda row: (row["id_upr"], row["version_ym"] // 100)
    ):
        year_rows = list(group)
        for row, ytd_cost in zip(
            year_rows, accumulate(row["atr"] for row in year_rows)
        ):
            month = str(row["version_ym"])
            plant_keys = {key: row[key] for key in ("id_upr", "id_tecnologia")}
            trades.append(
                trade_row(
                    f"15/{month[4:]}/{month[:4]}",
                    q_v_tot=row["power_mwh"],
                    **plant_keys,
                )
            )
            balances.append(balance(month, str(ytd_cost), **plant_keys))
    return trades, balances


def generate_fleet_tables() -> dict[str, list[dict]]:
    """Generate the wide table, raw source rows for a subset of its plants, and production rows for rival plants."""
    rng = random.Random(11)
    edge_case_tables = generate_edge_case_tables()
    known_rows = list(_generate_plant_months(rng, range(100)))
    trades, balances = _build_raw_sources(known_rows[:700])
    anomalies = [
        {"power_mwh": None},
        {"power_mwh": -40},
        {"atr": None},
        {"atr": 5_000},
        {"otros": -4_000_000},
        {},
    ]
    duplicate_key_rows = [
        row | anomaly for anomaly in anomalies for row in rng.sample(known_rows, 8)
    ]
    rival_rows = [
        market_row(
            f"{row['power_mwh']},5", id_unidad="MWH", id_grupo_empresarial="EMPRESA2"
        )
        | {key: str(row[key]) for key in ("version_ym", "id_upr", "id_tecnologia")}
        for row in _generate_plant_months(rng, range(100, 115))
    ]
    return {
        "plant_months": [
            row | {"row_id": row_id}
            for row_id, row in enumerate(known_rows + duplicate_key_rows)
        ],
        "market_settlements": trades + edge_case_tables["market_settlements"],
        "ledger_balances": balances + edge_case_tables["ledger_balances"],
        "stage_market": rival_rows + edge_case_tables["stage_market"],
    }
