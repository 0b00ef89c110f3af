"""Hand-worked ranking cases and calendar boundaries."""

from __future__ import annotations

from tessera.functions.time import epoch_year
from tessera.operators import ratings as R


def small(spark):
    movies = spark.createDataFrame([(i, t, "g") for i, t in zip(range(1, 6), "ABCDE")], "movieId long, title string, genres string")
    ratings = [(1, 5.0), (1, 4.0), (1, 3.0), (2, 5.0), (2, None), (3, 1.0), (3, 2.0), (3, 3.0), (5, None), (9, 1.0), (9, float("nan"))]
    ratings = spark.createDataFrame([(u, m, r, 0) for u, (m, r) in enumerate(ratings)], "userId long, movieId long, rating double, timestamp long")
    return movies, ratings


def test_most_rated_order(spark):
    movies, ratings = small(spark)
    got = [tuple(r) for r in R.most_rated(R.rated_movie_stats(movies, ratings)).collect()]
    assert got == [(1, "A", 4.0, 3), (3, "C", 2.0, 3), (2, "B", 5.0, 1), (5, "E", None, 0)]


def test_weighted_ranking_small_prior(spark):
    movies, ratings = small(spark)
    got = [(r.movieId, r.rating, r["count"], r.weighted_mean, r.title) for r in R.top_weighted(R.weighted_ranking(movies, ratings, m=5)).collect()]
    assert [g[0] for g in got] == [1, 2, 9, 3, 5]
    assert abs(got[0][3] - 27 / 8) < 1e-12 and abs(got[1][3] - 20 / 6) < 1e-12 and abs(got[2][3] - 16 / 6) < 1e-12
    assert got[2][4] is None and got[4][3] is None
    # With no prior weight the weighted mean is the plain mean.
    plain = {r.movieId: (r.rating, r.weighted_mean) for r in R.weighted_ranking(movies, ratings, m=0).collect()}
    assert all(w == m for m, w in plain.values() if m is not None)


def test_year_boundary_in_any_session_zone(spark):
    df = spark.createDataFrame([(1420070399,), (1420070400,)], "t long")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert [r[0] for r in df.select(epoch_year("t")).collect()] == [2014, 2015]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_plans_stay_in_the_jvm(spark, sf001):
    from tessera.plans import movies

    text = movies.rated_movie_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "Scan ExistingRDD" not in text
    top = R.most_rated(movies.rated_movie_stats(spark, sf001))
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    scan = movies.movie_rating_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "userId" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_most_rated_job_plan(spark, sf001):
    import os

    from tessera.plans import movies
    from tessera.session import scratch_dir
    from tessera.sources.files import write_csv

    base = scratch_dir(spark, "plan")
    for table in ("movies", "ratings"):
        write_csv(spark.read.parquet(os.path.join(sf001, f"{table}.parquet")), f"{base}/{table}")
    plan = movies.most_rated_movies(spark, f"{base}/movies", f"{base}/ratings")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Python" not in plan
    # Ratings are read for two columns only and aggregated before they meet the catalog.
    assert "struct<movieId:string,rating:string>" in plan
    # The tree prints parents first: the join must sit above the per-movie aggregate.
    assert plan.index("Join") < plan.index("HashAggregate")
