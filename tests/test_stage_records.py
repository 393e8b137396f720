"""Test that stage metrics are fully recorded after a session exceeds Spark's stage retention limit."""

from tests.traffic import recording_stages


def test_records_all_executed_stages_beyond_retention_limit(spark):
    rdd = spark.range(0, 3, 1, 1)._jdf.toJavaRDD()
    for _ in range(1_000):
        rdd.count()
    shuffled_rdd = rdd.repartition(1)
    with recording_stages(spark) as stages:
        for _ in range(100):
            shuffled_rdd.count()
    assert sorted((stage.rows_shuffled, stage.rows_received) for stage in stages) == [
        (0, 3)
    ] * 100 + [(3, 0)]
