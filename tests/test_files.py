"""CSV and Parquet round trips and object-store option handling."""

from __future__ import annotations

import os

import pytest
from tessera.session import scratch_dir
from tessera.sources.files import read_csv, write_csv
from tessera.sources.quoted_csv import read_quoted_csv


def test_csv_edge_cases(spark):
    rows = [(2, 'Say "Hi", Bob (2001)', "C"), (3, "NA", None), (4, "  padded  ", ""), (5, "two\nlines", "null"), (6, "N/A", "x|y")]
    df = spark.createDataFrame(rows, "movieId bigint, title string, genres string")
    path = f"{scratch_dir(spark, 'csv-test')}/m"
    write_csv(df, path)
    back = {r.movieId: (r.title, r.genres) for r in read_csv(spark, path, multi_line=True).collect()}
    assert back == {"2": ('Say "Hi", Bob (2001)', "C"), "3": ("NA", None), "4": ("  padded  ", ""),
                    "5": ("two\nlines", "null"), "6": ("N/A", "x|y")}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_csv_is_read_by_many_tasks(spark, tmp_path, end):
    fields = ['plain', '"two\nlines"', '""', "", '"say ""hi"",\n\nthen go"', '"\n' * 1 + 'x,y"', '"' + "long\n" * 300 + '"', "  padded  "]
    for name, rows in (("a", 400), ("b", 3), ("c", 0)):
        text = "".join(f"{name}{i},{fields[i * 7 % 8]},{fields[i % 8]}{end}" for i in range(rows))
        (tmp_path / f"{name}.csv").write_text(f"id,first,second{end}{text}", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = read_csv(spark, str(tmp_path), multi_line=True)
    want = sorted(map(str, whole.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
        got = read_quoted_csv(spark, str(tmp_path))
        assert got.columns == whole.columns
        assert sorted(map(str, got.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
