"""Movie rating jobs against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from comparison import assert_same, duck

from tessera.plans import movies as M

CASES = [
    (M.enriched_ratings, M.ENRICHED_RATINGS_SQL, False),
    (M.rated_movie_stats, M.RATED_MOVIE_STATS_SQL, False),
    (M.movie_rating_stats, M.MOVIE_RATING_STATS_SQL, False),
    (M.global_mean_rating, M.GLOBAL_MEAN_RATING_SQL, False),
    (M.weighted_ranking_all, M.WEIGHTED_RANKING_SQL, False),
    (M.weighted_ranking_small_prior, M.WEIGHTED_RANKING_SMALL_PRIOR_SQL, False),
    (M.rated_movies, M.RATED_MOVIES_SQL, False),
    (M.rating_histogram, M.RATING_HISTOGRAM_SQL, False),
    (M.lowest_rating_buckets, M.LOWEST_RATING_BUCKETS_SQL, True),
    (M.ratings_per_year, M.RATINGS_PER_YEAR_SQL, True),
    (M.ratings_per_year_after_2014, M.RATINGS_PER_YEAR_AFTER_2014_SQL, True),
    (M.ratings_head, M.RATINGS_HEAD_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir).toPandas(), duck(data_dir, sql), ordered=ordered)


def test_lowest_rating_bucket_ids_are_python_ints_in_order(spark, odd):
    result = M.lowest_rating_bucket_ids(spark, odd)
    want = [int(v) for v in duck(odd, M.LOWEST_RATING_BUCKETS_SQL)["movieId"]]
    assert result.movie_ids == want and all(type(v) is int for v in result.movie_ids)
    assert len(result.movie_ids) <= 100
