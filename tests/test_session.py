"""Settings that keep tasks small."""

from pyspark.sql import functions as F

from starloom.session import configure, filter_before_joins


def test_rows_are_not_sorted_for_a_partitioned_table(spark, tmp_path):
    configure(spark)
    spark.sql(f"CREATE TABLE by_year (id BIGINT, year INT) USING PARQUET PARTITIONED BY (year) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_year SELECT id, CAST(id % 5 AS INT) FROM range(100)").first()[0]
    finally:
        spark.sql("DROP TABLE by_year")
    assert "InsertIntoHadoopFs" in plan and "Sort" not in plan


def test_shuffles_have_more_partitions_than_the_session_names_if_the_rows_need_them(spark):
    configure(spark)
    small = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        counts = spark.range(50_000).groupBy((F.col("id") * 7).alias("k")).count()
        assert counts.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_tasks_read_small_parts_of_a_table(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def test_rows_without_a_partner_are_dropped_before_they_are_shuffled(spark, tmp_path):
    spark.range(1000).withColumn("text", F.col("id").cast("string")).write.parquet(f"{tmp_path}/texts")
    spark.range(50).withColumn("mark", F.col("id") % 3).write.parquet(f"{tmp_path}/marks")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filter_before_joins(spark)
        marks = spark.read.parquet(f"{tmp_path}/marks").where("mark in (0, 1)")
        joined = spark.read.parquet(f"{tmp_path}/texts").join(marks, "id")
        joined.createOrReplaceTempView("joined")
        assert "might_contain" in spark.sql("EXPLAIN SELECT * FROM joined").first()[0]
        assert joined.count() == 34
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tables_are_written_with_zstandard(spark, tmp_path):
    import pyarrow.parquet as pq

    configure(spark).range(10).coalesce(1).write.parquet(f"{tmp_path}/t")
    (file,) = (tmp_path / "t").glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
