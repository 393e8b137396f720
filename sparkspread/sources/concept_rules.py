"""The study's default concept rules, which a `concept_rules` table in the data directory can override."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from sparkspread.runtime import collect_bounded
from sparkspread.sources.tables import table_exists, read_table
from sparkspread.study import (
    COST_CONCEPTS,
    MARKET_CONCEPTS,
    LEDGER_EXCLUDED_CONCEPTS,
    column_name,
)

MAX_RULES = 10_000

COST_SIDE = "cost"
MARKET_SIDE = "market"


@dataclass(frozen=True)
class ConceptRules:
    """Rules for how each concept contributes to the margin.

    The rules are configuration rather than data, so jobs inline them as literals: filters need no join and
    work unchanged on streaming DataFrames.
    """

    sides: dict[str, str]
    wide_columns: dict[str, str]
    removed_from_ledger: tuple[str, ...]

    def on_side(self, side: str) -> list[str]:
        """Return the concepts on the given margin side (cost or market revenue)."""
        return [
            concept
            for concept, concept_side in self.sides.items()
            if concept_side == side
        ]


STANDARD_RULES = ConceptRules(
    sides=dict.fromkeys(COST_CONCEPTS, COST_SIDE)
    | dict.fromkeys(MARKET_CONCEPTS, MARKET_SIDE),
    wide_columns={
        concept: column_name(concept) for concept in COST_CONCEPTS + MARKET_CONCEPTS
    },
    removed_from_ledger=LEDGER_EXCLUDED_CONCEPTS,
)


def read_concept_rules(spark: SparkSession, data_dir: str) -> ConceptRules:
    """Read the concept rules from `data_dir`, falling back to `STANDARD_RULES` if the table does not exist."""
    if not table_exists(spark, data_dir, "concept_rules"):
        return STANDARD_RULES
    rules = collect_bounded(
        read_table(spark, data_dir, "concept_rules"), MAX_RULES, "concept rules"
    )
    return ConceptRules(
        sides={
            rule.id_concepto_ctrl: rule.margin_side
            for rule in rules
            if rule.margin_side is not None
        },
        wide_columns={
            rule.id_concepto_ctrl: rule.wide_column
            for rule in rules
            if rule.wide_column is not None
        },
        removed_from_ledger=tuple(
            rule.id_concepto_ctrl for rule in rules if rule.ledger_removed
        ),
    )
