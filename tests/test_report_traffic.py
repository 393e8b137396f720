"""Test that plant-month rows and their predictions are not collected to the driver."""

import pytest
from pyspark.sql import functions as F

from sparkspread.models.metrics import union_predictions
from sparkspread.models.nearest import predict_nearest
from sparkspread.plans.forecasting import comparison
from sparkspread.plans.forecasting.reporting import ModelReport
from tests.traffic import recording_stages


def _make_plants_df(spark, n_rows):
    columns = (
        "xxhash64(id) AS row_id",
        "if(id % 4 = 0, 'NC', 'GN') AS id_tecnologia",
        "double(hash(id)) AS power",
    )
    return spark.range(0, n_rows, 1, 2).selectExpr(
        *columns, "-1 - pmod(xxhash64(id, 1), 1000000000) AS cost"
    )


def test_error_report_does_not_collect_rows_or_predictions(spark, monkeypatch):
    plants_df = _make_plants_df(spark, 50_000)
    predictions_df = plants_df.withColumn(
        "prediction", F.expr("cost + if(id_tecnologia = 'NC', 8D, -4D)")
    )
    report = ModelReport(union_predictions({"shifted": predictions_df}, "row_id"), None)
    monkeypatch.setattr(comparison, "_modelling_rows", lambda *_: plants_df)
    monkeypatch.setattr(comparison, "_split", lambda _: (plants_df, plants_df))
    monkeypatch.setattr(comparison, "_compare_models", lambda *_: report)
    with recording_stages(spark) as stages:
        actual = (
            comparison.model_error_report(spark, "unread")
            .select("scope", "n_rows", "n_test", "mae")
            .collect()
        )
    assert sorted(actual) == [
        ("GN", 37_500, 37_500, 4),
        ("NC", 12_500, 12_500, 8),
        ("all", 50_000, 50_000, 5),
    ]
    assert sum(stage.result_bytes for stage in stages) < 150_000


def test_knn_predictions_are_not_collected(spark):
    predictions_df = predict_nearest(
        _make_plants_df(spark, 2_000), _make_plants_df(spark, 30_000), ["power"], 3
    )
    with recording_stages(spark) as stages:
        assert (
            predictions_df.agg(
                F.count("*"), F.count("prediction"), F.count("reach")
            ).first()
            == (30_000,) * 3
        )
    assert sum(stage.result_bytes for stage in stages) < 150_000
