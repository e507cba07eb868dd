from cadenza.sources.tables import scan_jdbc, scan_sql

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def test_parallel_jdbc_read_round_trip(spark):
    # An in-memory embedded database: it lives inside this JVM only.
    url = "jdbc:derby:memory:cadenza_jdbc_test;create=true"
    rows = [(i, f"track {i}", i % 101) for i in range(1, 501)]
    df = spark.createDataFrame(rows, "n int, name string, popularity int")
    df.write.jdbc(url, "tracks", mode="overwrite", properties={"driver": DERBY})
    back = scan_jdbc(spark, url, "tracks", "n", 1, 500, 4, {"driver": DERBY})
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.collect())) == rows


def test_scan_sql_binds_parameters(spark):
    spark.range(10).createOrReplaceTempView("numbers_for_scan_sql")
    got = scan_sql(spark, "SELECT id FROM IDENTIFIER(:t) WHERE id >= :low",
                   t="numbers_for_scan_sql", low=7)
    assert sorted(r.id for r in got.collect()) == [7, 8, 9]
