"""Reports on devices, genres and similar movies, the telemetry archive, and SQL over named views."""

from __future__ import annotations

import json
from itertools import combinations

import numpy as np
import pytest
from comparison import assert_same, duck
from pyspark.sql import functions as F

from tessera.operators.archive import archive_telemetry
from tessera.operators.devices import device_health, sensor_alerts
from tessera.operators.ratings import genre_year_trends, liked_together, similar_movies
from tessera.plans import movies as M
from tessera.schemas import READING_COLUMNS
from tessera.session import scratch_dir


CASES = [
    (M.genre_year_trends, M.GENRE_YEAR_TRENDS_SQL),
    (M.similar_movies, M.SIMILAR_MOVIES_SQL),
    (M.yearly_movie_charts, M.YEARLY_MOVIE_CHARTS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, statement):
    got = job(spark, sf01).toPandas()
    assert len(got)
    assert_same(got, duck(sf01, statement))


def test_any_statement_over_the_views(spark, sf001):
    got = M.query_ratings(spark, sf001, "SELECT count(*) AS n FROM movies_ratings JOIN movies USING (movieId)").first().n
    assert got == M.enriched_ratings(spark, sf001).count()


def test_genres_by_hand(spark):
    movies = spark.createDataFrame([(1, "a", "War|War||Crime"), (2, "b", None), (3, "c", "|")], "movieId long, title string, genres string")
    rated = [(1, 1, 4.0, 0), (2, 1, 2.0, 0), (1, 2, 5.0, 0), (1, 3, 1.0, 0), (3, 3, float("nan"), 0), (1, 9, 5.0, 0), (1, 1, 5.0, 1 << 62)]
    ratings = spark.createDataFrame(rated, "userId long, movieId long, rating double, timestamp long")
    got = {tuple(r) for r in genre_year_trends(movies, ratings).collect()}
    assert got == {("War", 1970, 2, 3.0, 0.5), ("Crime", 1970, 2, 3.0, 0.5), (None, 1970, 2, 3.0, 0.5)}


def test_similar_movies_need_common_users(spark):
    movies = spark.createDataFrame([(i, str(i)) for i in (1, 2, 3)], "movieId long, title string")
    rated = [(u, m, 5.0, 1) for u in range(6) for m in (1, 2)] + [(u, 3, 5.0, 1) for u in range(2, 9)] + [(0, 2, 1.0, 2), (1, 1, 1.0, 0)]
    ratings = spark.createDataFrame(rated, "userId long, movieId long, rating double, timestamp long")
    got = {tuple(r) for r in similar_movies(movies, ratings).collect()}
    assert got == {(1, 1, 2, "2", 5, 5 / 6), (2, 1, 1, "1", 5, 5 / 6)}


def test_pairs_of_a_user_with_many_likes_are_made_by_many_tasks(spark):
    own = {1: 200, 2: 3, 3: 1, None: 4}
    likes = spark.createDataFrame([(u, m, n) for u, n in own.items() for m in range(n)], "userId long, movieId long, own long")
    pairs = liked_together(likes, at_once=1000).withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(zip(pairs.userId, pairs.a_id, pairs.b_id)) == [(u, a, b) for u in (1, 2) for a, b in combinations(range(own[u]), 2)]
    assert pairs.groupby("task").size().max() < 2000
    assert liked_together(likes.where("userId > 3"), at_once=1000).isEmpty()


def lines(spark, rows):
    """Telemetry lines of (ts, device, temp), with all other columns null."""
    full = [(i, *(dict(zip(("ts", "device", "temp"), r)).get(c) for c in READING_COLUMNS)) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, "line_no long, " + ", ".join(f"{c} string" for c in READING_COLUMNS))


def test_device_health_by_hand(spark):
    rows = [("10.9999999", "a", "1"), ("10.9999999", "a", "1"), ("7300.5", "a", "nan"), ("7200", "a", None), ("x", "a", "-999"), ("1e30", "a", "2"), ("5", None, "1")]
    found = device_health(lines(spark, rows)).withColumns({c: F.unix_micros(c) for c in ("first_seen", "last_seen")})
    got = {r.device: tuple(r)[1:] for r in found.collect()}
    assert got == {"a": (6, 1, 2, 10_999_999, 7_300_500_000, 7189.000001), None: (1, 0, 0, 5_000_000, 5_000_000, None)}


def test_alerts_equal_a_look_at_each_hour(spark):
    draw = np.random.default_rng(3)
    at = np.sort(draw.integers(0, 4 * 3600, 900))
    values = np.round(draw.standard_t(2, 900), 3)
    rows = [(str(t), "ab"[i % 2], str(v)) for i, (t, v) in enumerate(zip(at, values))] + [(str(t), "same", "0.1") for t in range(0, 7000, 7)]
    rows += [("3600", None, "1"), ("oops", "a", "1")]
    want = {}
    for i, v in enumerate(values):
        past = values[(np.arange(900) % 2 == i % 2) & (at >= at[i] - 3600) & (at < at[i])]
        if len(past) >= 10 and abs(v - past.mean()) > 3 * past.std(ddof=1):
            want[i] = (past.mean(), past.std(ddof=1))
    got = {r.line_no: (r.usual, r.spread) for r in sensor_alerts(lines(spark, rows)).collect()}
    assert want and got.keys() == want.keys()
    assert all(np.allclose(got[i], want[i]) for i in want)


def test_archive_grows_without_repeats(spark):
    folder = scratch_dir(spark, "archive")
    text = lambda **fields: json.dumps({"ts": "2024-01-01T00:00:00.5", "device": "a", "temp": " 1.5 ", "light": "TRUE", "co": "nan"} | fields)
    stored = [text(), text(), text(ts="2024-01-01T00:00:00Z"), text(device=1), "{", None, text(device="b")]
    later = [*stored, text(), text(device="c"), "[]"]

    def run(messages):
        rows = [(0, i, 100 - i if i < 2 else 100 + i, m and m.encode()) for i, m in enumerate(messages)]
        records = spark.createDataFrame(rows, "partition int, offset long, t long, value binary").withColumn("timestamp", F.timestamp_seconds("t"))
        kept = archive_telemetry(records, folder).orderBy("offset").collect()
        sizes = [spark.read.parquet(f"{folder}/{name}").count() for name in ("archive", "repeats", "quarantine")]
        return [(r.offset, r.device, r.temp, r.light, r.co) for r in kept], sizes

    first = [(1, "a", 1.5, True, None), (6, "b", 1.5, True, None)]
    assert run(stored) == (first, [2, 1, 4])
    assert run(stored) == (first, [2, 1, 4])
    assert run(later) == ([*first, (8, "c", 1.5, True, None)], [3, 2, 5])
    reasons = {r.reason for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert reasons == {"not a JSON object", "no event time", "no device"}
