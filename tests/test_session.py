from tarn.session import run_concurrently, apply_recommended_settings


def test_recommended_settings_apply_only_to_unset_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    session.conf.unset("spark.sql.shuffle.partitions")
    apply_recommended_settings(session)
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert (
        int(session.conf.get("spark.sql.shuffle.partitions"))
        == 2 * spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_concurrent_jobs_preserve_result_order_and_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "loads")
    try:
        results = run_concurrently(
            spark,
            lambda n: (n, sc.getLocalProperty("spark.scheduler.pool")),
            range(5),
            at_once=3,
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [(n, "loads") for n in range(5)]
