"""Session helpers: the shared checkpoint folder and per-run scratch folders."""

from __future__ import annotations

from tessera.session import checkpoint_root, scratch_dir, use_utc


def test_checkpoint_root_is_the_configured_folder(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_scratch_dirs_are_new_and_under_the_root(spark):
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b
    assert a.startswith(checkpoint_root(spark))


def test_use_utc_pins_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        use_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_cut_lineage_keeps_rows_and_reads_from_the_copy(spark):
    from tessera.session import cut_lineage

    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    copy = cut_lineage(df)
    assert sorted(copy.collect()) == sorted(df.collect())
    assert "Range" not in copy._jdf.queryExecution().executedPlan().toString()


def test_written_tables_take_little_disk(spark):
    from tessera.session import written

    table = written(spark.range(10).selectExpr("cast(id AS string) AS text"), "small")
    assert all(path.endswith(".zstd.parquet") for path in table.inputFiles())
    assert table.count() == 10
