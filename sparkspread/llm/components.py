"""Connected components by hooking and pointer jumping, which needs few joins even for long chains.

A labels DataFrame has the columns `id` and `component`, the smallest reachable id. It contains only the ids that
differ from their component. All joins are between materialized tables with two numeric columns. Small tables are
broadcast; for large ones, adaptive query execution handles skewed join keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.operators.joins import WORD_BYTES, hint_by_size
from sparkspread.runtime import materialize

ROWS_PER_TASK = 100_000


def materialize_compact(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a numeric DataFrame, coalesce its partitions to suit its size, and return it with its row count."""
    materialized = materialize(df)
    n_rows = materialized.count()
    return materialized.coalesce(n_rows // ROWS_PER_TASK + 1), n_rows


def _materialize_labels(labels: DataFrame) -> DataFrame:
    materialized, n_rows = materialize_compact(labels)
    return hint_by_size(materialized, n_rows * WORD_BYTES * (len(labels.columns) + 1))


def with_component(
    df: DataFrame, labels: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add or replace `output_column` with the component of the id in `id_column`."""
    joined = df.join(
        labels.toDF("labelled_id", "label"),
        F.col(id_column) == F.col("labelled_id"),
        "left",
    )
    return joined.withColumn(output_column, F.coalesce("label", id_column)).drop(
        "labelled_id", "label"
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node in a forest to its root by pointer jumping, doubling the distance with every join."""
    parents = _materialize_labels(parents)
    while True:
        ancestors = _materialize_labels(
            with_component(parents, parents, "component", "ancestor")
        )
        if ancestors.filter("ancestor != component").isEmpty():
            return parents
        parents = ancestors.select("id", F.col("ancestor").alias("component"))


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the two components in each row of `edges` and return the updated labels."""
    edges = edges.toDF("one", "other")
    while True:
        ordered = edges.select(
            F.greatest("one", "other").alias("high"),
            F.least("one", "other").alias("low"),
        )
        ordered, n_edges = materialize_compact(ordered.filter("high != low"))
        if n_edges == 0:
            return labels
        roots = _find_roots(
            ordered.groupBy(F.col("high").alias("id")).agg(
                F.min("low").alias("component")
            )
        )
        labels = _materialize_labels(
            with_component(labels, roots, "component", "component").unionByName(roots)
        )
        edges = with_component(
            with_component(ordered, roots, "high", "one"), roots, "low", "other"
        )
