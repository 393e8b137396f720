"""Z-score standardisation using column means and population standard deviations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame


class ScalingStats(NamedTuple):
    """Mean and population standard deviation of a column. A constant column has deviation 0."""

    mean: float
    deviation: float

    @property
    def unit(self) -> float:
        """The scale factor: the standard deviation, or 1 for a constant column."""
        return self.deviation or 1.0

    def standardise(self, value: Column) -> Column:
        """Convert a value to its z-score."""
        return (value - self.mean) / self.unit

    def restore(self, z_score: Column) -> Column:
        """Convert a z-score back to the original scale."""
        return z_score * self.unit + self.mean


def measure_scales(rows: DataFrame, columns: Sequence[str]) -> dict[str, ScalingStats]:
    """Compute each column's scaling statistics in a single pass that collects one row."""
    summaries = rows.selectExpr(
        *(
            f"array(min({value}), max({value}), avg({value}), stddev_pop({value}))"
            for value in (f"double(`{name}`)" for name in columns)
        )
    ).first()
    return {
        name: (
            ScalingStats(min_value or 0.0, 0.0)
            if min_value == max_value
            else ScalingStats(mean, stddev)
        )
        for name, (min_value, max_value, mean, stddev) in zip(columns, summaries)
    }


def standardise(rows: DataFrame, column_stats: dict[str, ScalingStats]) -> DataFrame:
    """Replace each column in `column_stats` with its z-score."""
    return rows.withColumns(
        {name: stats.standardise(rows[name]) for name, stats in column_stats.items()}
    )
