"""Movie rating jobs over a data folder, and the whole batch jobs over CSV exports.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
``movies`` and ``ratings``; the tests compare the Spark job with it.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_year
from tessera.operators import ratings as R
from tessera.operators.deliveries import ranking, stored_counts, take_in
from tessera.operators.taste import predict_latest, recommend
from tessera.plans.tables import MOVIES, RATINGS, load
from tessera.session import sql, use_utc
from tessera.sources.files import csv_to_parquet, read_parquet
from tessera.sources.object_store import TemporaryCredentials, read_csv_from_store


RANKED = ["movieId", "title", "rating", "count", "weighted_mean"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return load(spark, data_dir, MOVIES), load(spark, data_dir, RATINGS)


# Shared DuckDB fragment: ratings with NaN turned into null.
_CLEAN = "(SELECT userId, movieId, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, timestamp FROM ratings)"

ENRICHED_RATINGS_SQL = f"""
SELECT m.movieId, m.title, m.genres, r.userId, r.rating, r.timestamp,
       CAST(year(make_timestamp(r.timestamp * 1000000)) AS BIGINT) AS year
FROM movies m JOIN {_CLEAN} r ON m.movieId = r.movieId
"""


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of a catalog movie with title, genres and the UTC year it was given."""
    movies, ratings = _inputs(spark, data_dir)
    return R.enrich_ratings(R.join_ratings(movies, ratings))


RATED_MOVIE_STATS_SQL = f"""
SELECT m.movieId, m.title, avg(r.rating) AS avg_rating, count(r.rating) AS count
FROM movies m JOIN {_CLEAN} r ON m.movieId = r.movieId
GROUP BY m.movieId, m.title
"""


def rated_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count of every catalog movie that has ratings."""
    movies, ratings = _inputs(spark, data_dir)
    return R.rated_movie_stats(movies, ratings)


MOVIE_RATING_STATS_SQL = f"""
SELECT movieId, avg(rating) AS rating, count(rating) AS count
FROM {_CLEAN} GROUP BY movieId
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie mean and non-null count straight from ratings, unknown ids included."""
    _, ratings = _inputs(spark, data_dir)
    return R.rating_stats(ratings, ["movieId"])


GLOBAL_MEAN_RATING_SQL = f"SELECT avg(rating) AS overall_mean FROM {_CLEAN}"


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of all ratings, as a one-row table."""
    _, ratings = _inputs(spark, data_dir)
    return R.global_mean(ratings)


WEIGHTED_RANKING_SQL = f"""
WITH c AS (SELECT avg(rating) AS c FROM {_CLEAN}),
s AS (SELECT movieId, avg(rating) AS rating, count(rating) AS count FROM {_CLEAN} GROUP BY movieId)
SELECT s.movieId, s.rating, s.count,
       CASE WHEN s.count > 0 THEN (s.rating * s.count + c.c * 25000.0) / (s.count + 25000.0) END AS weighted_mean,
       m.title, m.genres
FROM s CROSS JOIN c LEFT JOIN movies m ON s.movieId = m.movieId
"""


def weighted_ranking_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian weighted mean (prior weight 25000) of every rated movie id, with details."""
    movies, ratings = _inputs(spark, data_dir)
    return R.weighted_ranking(movies, ratings, R.DEFAULT_PRIOR_WEIGHT)


# Prior weight of the small-prior ranking: a few virtual votes, so movies with many
# ratings keep close to their own mean and the order differs from the global mean's.
SMALL_PRIOR_WEIGHT = 5
WEIGHTED_RANKING_SMALL_PRIOR_SQL = WEIGHTED_RANKING_SQL.replace("25000.0", f"{SMALL_PRIOR_WEIGHT}.0")


def weighted_ranking_small_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian weighted mean of every rated movie id with a prior weight of 5 votes."""
    movies, ratings = _inputs(spark, data_dir)
    return R.weighted_ranking(movies, ratings, SMALL_PRIOR_WEIGHT)


RATED_MOVIES_SQL = "SELECT * FROM movies m WHERE EXISTS (SELECT 1 FROM ratings r WHERE r.movieId = m.movieId)"


def rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies with at least one rating row."""
    movies, ratings = _inputs(spark, data_dir)
    return R.rated_movies(movies, ratings)


RATING_HISTOGRAM_SQL = f"SELECT movieId, rating, count(*) AS count FROM {_CLEAN} GROUP BY movieId, rating"


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per movie and rating value."""
    _, ratings = _inputs(spark, data_dir)
    return R.rating_histogram(ratings)


LOWEST_RATING_BUCKETS_SQL = f"""
SELECT movieId, rating, count(*) AS count FROM {_CLEAN} WHERE rating IS NOT NULL
GROUP BY movieId, rating ORDER BY rating ASC, count DESC, movieId ASC LIMIT 100
"""


class RatingBuckets(NamedTuple):
    buckets: DataFrame
    movie_ids: list[int]


def lowest_rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 lowest-valued (movie, rating) buckets, most populous first within a value."""
    _, ratings = _inputs(spark, data_dir)
    return R.lowest_rating_buckets(R.rating_histogram(ratings), 100)


def lowest_rating_bucket_ids(spark: SparkSession, data_dir: str) -> RatingBuckets:
    """The bucket table together with the list of its movie ids as integers."""
    buckets = lowest_rating_buckets(spark, data_dir)
    return RatingBuckets(buckets, R.bucket_movie_ids(buckets))


RATINGS_PER_YEAR_SQL = """
SELECT CAST(year(make_timestamp(r.timestamp * 1000000)) AS BIGINT) AS year, count(*) AS count
FROM movies m JOIN ratings r ON m.movieId = r.movieId GROUP BY 1 ORDER BY 1
"""


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of catalog movies per UTC calendar year, in year order."""
    movies, ratings = _inputs(spark, data_dir)
    return R.ratings_per_year(movies, ratings)


RATINGS_PER_YEAR_AFTER_2014_SQL = """
SELECT * FROM (
  SELECT CAST(year(make_timestamp(r.timestamp * 1000000)) AS BIGINT) AS year, count(*) AS count
  FROM movies m JOIN ratings r ON m.movieId = r.movieId GROUP BY 1) WHERE year > 2014 ORDER BY year
"""


def ratings_per_year_after_2014(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rating counts for the years after 2014."""
    movies, ratings = _inputs(spark, data_dir)
    return R.ratings_per_year(movies, ratings, after=2014)


RATINGS_HEAD_SQL = "SELECT * FROM ratings ORDER BY userId, movieId, timestamp, rating ASC NULLS FIRST LIMIT 5"


def ratings_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five ratings by user, movie, time and rating (nulls first)."""
    _, ratings = _inputs(spark, data_dir)
    order = [F.col("userId"), F.col("movieId"), F.col("timestamp"), F.col("rating").asc_nulls_first()]
    return R.head(ratings, 5, order)


# The ranking of the whole most-rated job, in Spark SQL over the typed views.
# Ratings are aggregated per movie before the join with the catalog.
MOST_RATED_QUERY = """
WITH stats AS (
  SELECT movieId, avg(rating) AS avg_rating, count(rating) AS count
  FROM ratings GROUP BY movieId)
SELECT m.movieId, m.title, s.avg_rating, s.count
FROM movies m JOIN stats s ON m.movieId = s.movieId
ORDER BY s.count DESC, s.avg_rating DESC NULLS LAST, m.movieId ASC
LIMIT {n}
"""

MOST_RATED_MOVIES_SQL = f"""
SELECT m.movieId, m.title, avg(r.rating) AS avg_rating, count(r.rating) AS count
FROM movies m JOIN {_CLEAN} r ON m.movieId = r.movieId
GROUP BY m.movieId, m.title ORDER BY count DESC, avg_rating DESC NULLS LAST, m.movieId ASC LIMIT 100
"""


def most_rated_movies(
    spark: SparkSession,
    movies_csv: str,
    ratings_csv: str,
    credentials: TemporaryCredentials | None = None,
    n: int = 100,
) -> DataFrame:
    """Whole most-rated job: read both CSV exports (object store or local), type them,
    add each rating's UTC year, and rank movies by rating count in SQL over the
    views ``movies`` and ``ratings``, which stay registered for further statements.

    Text that does not parse becomes null. The result holds at most ``n`` rows.
    """
    use_utc(spark)
    movies = R.type_movies(read_csv_from_store(spark, movies_csv, credentials, multi_line=True))
    ratings_text = read_csv_from_store(spark, ratings_csv, credentials)
    ratings = R.clean_ratings(R.type_ratings(ratings_text)).withColumn("year", epoch_year("timestamp"))
    return sql(spark, MOST_RATED_QUERY.format(n=int(n)), movies=movies, ratings=ratings)


WEIGHTED_TOP_MOVIES_SQL = WEIGHTED_RANKING_SQL + " ORDER BY weighted_mean DESC NULLS LAST, movieId ASC LIMIT 20"


def weighted_top_movies(
    spark: SparkSession,
    movies_csv: str,
    ratings_csv: str,
    parquet_dir: str,
    m: float = R.DEFAULT_PRIOR_WEIGHT,
    n: int = 20,
    mode: str = "errorifexists",
) -> DataFrame:
    """Whole weighted-ranking job: convert both CSV exports to Parquet folders
    (types inferred from the values), read the copies back, and return the ``n``
    movies with the highest Bayesian weighted mean, with titles and genres.

    The Parquet copies go to ``<parquet_dir>/movies`` and ``<parquet_dir>/ratings``;
    ``mode="overwrite"`` replaces earlier copies there, by default they must not exist.
    """
    use_utc(spark)
    base = parquet_dir.rstrip("/")
    movies = csv_to_parquet(spark, movies_csv, f"{base}/movies", mode=mode, multi_line=True)
    ratings = csv_to_parquet(spark, ratings_csv, f"{base}/ratings", mode=mode)
    return R.top_weighted(R.weighted_ranking(movies, ratings, m), n)


GENRE_YEAR_TRENDS_SQL = f"""
WITH known AS (SELECT * FROM ({ENRICHED_RATINGS_SQL}) WHERE rating IS NOT NULL AND year IS NOT NULL),
names AS (SELECT movieId, list_filter(string_split(genres, '|'), lambda x: x <> '') AS names FROM movies),
named AS (SELECT DISTINCT movieId, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS genre FROM names),
years AS (SELECT year, count(*) AS of_year FROM known GROUP BY year)
SELECT genre, year, count(*) AS count, avg(rating) AS avg_rating, count(*) / any_value(of_year) AS share
FROM known JOIN named USING (movieId) JOIN years USING (year) GROUP BY genre, year
"""


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, mean and share of the ratings of each genre in each UTC calendar year."""
    return R.genre_year_trends(*_inputs(spark, data_dir))


SIMILAR_MOVIES_SQL = """
WITH latest AS (
  SELECT userId, movieId, rating, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS n
  FROM ratings WHERE isfinite(rating)),
likes AS (
  SELECT userId, movieId, count(*) OVER (PARTITION BY movieId) AS fans
  FROM latest WHERE n = 1 AND rating >= 4 AND movieId IN (SELECT movieId FROM movies)),
pairs AS (
  SELECT a.movieId, b.movieId AS similar_id, count(*) AS common, count(*) / (any_value(a.fans) + any_value(b.fans) - count(*)) AS similarity
  FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY 1, 2 HAVING count(*) >= 5),
placed AS (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, common DESC, similar_id) AS place FROM pairs)
SELECT p.movieId, place, similar_id, title AS similar_title, common, similarity
FROM placed p JOIN movies m ON m.movieId = similar_id WHERE place <= 10
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every catalog movie, the ten movies most liked by the users who like it."""
    return R.similar_movies(*_inputs(spark, data_dir))


#: The ten most rated movies of each year, over the views of :func:`query_ratings`.
YEARLY_CHARTS = """
WITH counted AS (
  SELECT year, movieId, title, avg(rating) AS avg_rating, count(rating) AS count
  FROM movies_ratings WHERE year IS NOT NULL GROUP BY year, movieId, title),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, avg_rating DESC NULLS LAST, movieId) AS place FROM counted)
SELECT year, CAST(place AS BIGINT) AS place, movieId, title, avg_rating, count FROM placed WHERE place <= 10
"""
YEARLY_MOVIE_CHARTS_SQL = f"WITH movies_ratings AS ({ENRICHED_RATINGS_SQL}) SELECT * FROM ({YEARLY_CHARTS})"


def query_ratings(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run any SQL statement over the views ``movies``, ``ratings`` and ``movies_ratings``.

    The last holds every rating of a catalog movie with title, genres and the UTC year it was given.
    """
    movies, ratings = _inputs(spark, data_dir)
    return sql(spark, statement, movies=movies, ratings=R.clean_ratings(ratings), movies_ratings=R.enrich_ratings(R.join_ratings(movies, ratings)))


def yearly_movie_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rated movies of each year, asked for in SQL."""
    return query_ratings(spark, data_dir, YEARLY_CHARTS)


USER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT userId, date_trunc('month', to_timestamp(timestamp) AT TIME ZONE 'UTC')::DATE AS month
  FROM ratings WHERE timestamp BETWEEN -62135596800 AND 253402300799),
began AS (SELECT userId, min(month) AS cohort FROM active GROUP BY userId),
sizes AS (SELECT cohort, count(*) AS n FROM began GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS users, count(*) / any_value(n) AS share
FROM active JOIN began USING (userId) JOIN sizes USING (cohort) GROUP BY 1, 2
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who began to rate in a month, how many still do in each later month."""
    return R.user_retention(_inputs(spark, data_dir)[1])


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating beside what the taste model predicts from all other ratings."""
    return predict_latest(_inputs(spark, data_dir)[1])


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalog movies for every user that they have not rated and are predicted to like best."""
    return recommend(*_inputs(spark, data_dir))


def growing_movie_ranking(spark: SparkSession, movies: DataFrame, files: list[str], store: str) -> DataFrame:
    """Take in files of new ratings one after the other, and return the ranking after each that was new.

    ``store`` is the folder that keeps the counts from one run to the next. A file is known by its name; one that
    has been taken in before is not read again and gives no rows.
    """
    use_utc(spark)
    numbers = [take_in(spark, store, path.rstrip("/").rsplit("/", 1)[-1], read_parquet(spark, path)) for path in files]
    states = [ranking(movies, stored_counts(spark, store, n)).withColumn("delivery", F.lit(n)) for n in numbers if n is not None]
    if not states:
        return ranking(movies, stored_counts(spark, store, 0)).select(F.lit(0).alias("delivery"), *RANKED)
    return reduce(DataFrame.union, states).select("delivery", *RANKED)
