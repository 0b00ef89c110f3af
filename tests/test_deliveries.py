"""Statistics that grow with each delivery of ratings against a run over all of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import deliveries as D
from tessera.operators import ratings as R
from tessera.plans.movies import RANKED, growing_movie_ranking
from tessera.session import scratch_dir

ROWS = [(1, 10, 4.5, 100), (1, 10, 4.5, 100), (2, 10, None, 5), (3, 11, float("nan"), 7), (4, 12, 3.0, 1600000000), (5, 99, 1.0, 1600000001), (6, 10, 2.0, 1700000000)]


@pytest.fixture
def tables(spark):
    movies = spark.createDataFrame([(10, "A", "x"), (11, "B", None), (12, "C", "y")], "movieId bigint, title string, genres string")
    return movies, spark.createDataFrame(ROWS, "userId bigint, movieId bigint, rating double, timestamp bigint")


def same(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_deliveries_in_any_order_equal_one_run(spark, tables):
    movies, ratings = tables
    base = scratch_dir(spark, "deliveries-test")
    files = [f"{base}/early", f"{base}/late"]
    ratings.where("timestamp < 1000").write.parquet(files[0])
    ratings.where("timestamp >= 1000").write.parquet(files[1])
    for store, order in (("a", [files[0], files[0], files[1]]), ("b", [files[1], files[0], files[1]])):
        got = growing_movie_ranking(spark, movies, order, f"{base}/{store}")
        assert {r.delivery for r in got.collect()} == {1, 2}
        assert same(got.where("delivery = 2").select(RANKED), R.weighted_ranking(movies, ratings).select(RANKED))
        counts = D.stored_counts(spark, f"{base}/{store}")
        assert same(D.histogram(counts), R.rating_histogram(ratings))
        assert same(D.per_year(movies, counts), R.ratings_per_year(movies, ratings))
    assert growing_movie_ranking(spark, movies, files, f"{base}/a").count() == 0


def test_a_delivery_that_was_cut_short_counts_once(spark, tables):
    movies, ratings = tables
    store = scratch_dir(spark, "deliveries-test")
    # Made up: counts of a job that ended before it could list them.
    spark.createDataFrame([(10, 5.0, 1970, 9)], D.COUNTS).write.parquet(f"{store}/counts/unlisted")
    assert D.take_in(spark, store, "all", ratings) == 1
    assert D.take_in(spark, store, "all", ratings) is None
    assert D.stored_counts(spark, store).agg(F.sum("ratings")).first()[0] == len(ROWS)


def test_year_bound_reaches_the_scan(spark, tables):
    movies, ratings = tables
    path = scratch_dir(spark, "years")
    ratings.write.parquet(path)
    late = R.ratings_per_year(movies, spark.read.parquet(path), after=2019)
    assert [tuple(r) for r in late.collect()] == [(2020, 1), (2023, 1)]
    assert "GreaterThanOrEqual(timestamp,1577836800)" in late._jdf.queryExecution().executedPlan().toString()
