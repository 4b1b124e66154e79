"""Session settings: shuffle partitions sized from the input, adaptive execution on."""

from bankmart.session import PARTITION_BYTES, configure, shuffle_partitions


def test_shuffle_partitions_sized_from_input():
    assert shuffle_partitions(0) == 1
    assert shuffle_partitions(1) == 1
    assert shuffle_partitions(PARTITION_BYTES) == 1
    assert shuffle_partitions(PARTITION_BYTES + 1) == 2
    # 100 TB in 256 MB partitions.
    assert shuffle_partitions(100 * 1024 ** 4) == 409600
    assert shuffle_partitions(10, minimum=64) == 64


def test_configure_sets_adaptive_execution_and_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        configure(spark, input_bytes=3 * PARTITION_BYTES)
        parallelism = spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(max(3, parallelism))
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        configure(spark, conf={"spark.sql.shuffle.partitions": before})
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
