"""Movie ratings: joins, per-movie statistics, rankings and yearly counts.

Plans aggregate ratings before they meet the catalog wherever the result
allows it: ratings are the large table and a popular movie can hold a large
share of them, so a map-side partial aggregate shrinks both the shuffle and
the skew before any join. The catalog is joined to one row per movie.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import nan_to_null, parse_decimal, parse_long, strict
from tessera.functions.time import SECONDS_PER_DAY, epoch_year
from tessera.session import cut_lineage
from tessera.streaming.sinks import SHUFFLE_PARTITIONS

# Prior weight of the Bayesian weighted mean: the number of "virtual" votes
# at the global mean added to every movie.
DEFAULT_PRIOR_WEIGHT = 25000
# Pairs of a user's likes, in either order, that one task makes, about. Up to half
# as many are counted at once, at about 100 bytes of the task's memory each.
PAIRED_AT_ONCE = 4_000_000


def clean_ratings(ratings: DataFrame, value: str = "rating") -> DataFrame:
    """NaN ratings become null: they count neither as a value nor in a mean."""
    return ratings.withColumn(value, nan_to_null(value))


def type_ratings(ratings_text: DataFrame, strict_types: bool = False) -> DataFrame:
    """Type a ratings table read as text: ids and epoch to bigint, rating to double.

    Text that does not parse becomes null; with ``strict_types`` the query fails instead.
    """
    cols = {
        "userId": parse_long("userId"),
        "movieId": parse_long("movieId"),
        "rating": parse_decimal("rating"),
        "timestamp": parse_long("timestamp"),
    }
    if strict_types:
        cols = {name: strict(expr, name, name) for name, expr in cols.items()}
    return ratings_text.select(*[expr.alias(name) for name, expr in cols.items()])


def type_movies(movies_text: DataFrame, strict_types: bool = False) -> DataFrame:
    """Type a movie catalog read as text: the id becomes bigint, title and genres stay as stored."""
    movie_id = parse_long("movieId")
    if strict_types:
        movie_id = strict(movie_id, "movieId", "movieId")
    return movies_text.select(movie_id.alias("movieId"), "title", "genres")


def join_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating of a catalog movie with the movie's title and genres (inner join).

    Ratings of unknown movies and movies without ratings drop out. The join is
    left to the planner: a catalog under the broadcast threshold is broadcast,
    a larger one is sort-merge joined, and adaptive execution splits a hot movie.
    """
    return movies.select("movieId", "title", "genres").join(
        ratings.select("movieId", "userId", "rating", "timestamp"), "movieId", "inner"
    ).select("movieId", "title", "genres", "userId", "rating", "timestamp")


def enrich_ratings(joined: DataFrame) -> DataFrame:
    """Type a joined rating row and tag it with the UTC calendar year it was given."""
    return joined.select(
        F.col("movieId").cast("bigint").alias("movieId"),
        "title",
        "genres",
        F.col("userId").cast("bigint").alias("userId"),
        nan_to_null(F.col("rating").cast("double")).alias("rating"),
        F.col("timestamp").cast("bigint").alias("timestamp"),
        epoch_year("timestamp").alias("year"),
    )


def rating_stats(ratings: DataFrame, keys: list[str] | None = None, value: str = "rating",
                 mean_name: str = "rating", count_name: str = "count") -> DataFrame:
    """Mean and non-null count of ``value`` per key; NaN counts as null.

    One aggregate computes both, with a map-side partial aggregate, so a hot
    key is combined before the shuffle.
    """
    keys = keys or ["movieId"]
    v = nan_to_null(value)
    return ratings.groupBy(*keys).agg(F.avg(v).alias(mean_name), F.count(v).alias(count_name))


def rated_movie_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating and count for every catalog movie with at least one rating row.

    Equals grouping the joined table by (movieId, title), because movieId is
    unique in the catalog, but aggregates the ratings first.
    """
    stats = rating_stats(ratings, ["movieId"], mean_name="avg_rating")
    return movies.select("movieId", "title").join(stats, "movieId", "inner").select("movieId", "title", "avg_rating", "count")


def most_rated_order() -> list[Column]:
    """Most ratings first, then the higher mean, then the smaller id (a total order)."""
    return [F.col("count").desc(), F.col("avg_rating").desc_nulls_last(), F.col("movieId").asc()]


def most_rated(stats: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` most rated movies; a sort followed by a limit plans as a top-k."""
    ordered = stats.orderBy(*most_rated_order())
    return ordered.limit(n) if n is not None else ordered


def global_mean(ratings: DataFrame, value: str = "rating") -> DataFrame:
    """Mean of every non-null rating, as a one-row table (null when there is none)."""
    return ratings.agg(F.avg(nan_to_null(value)).alias("overall_mean"))


def weighted_ranking(movies: DataFrame, ratings: DataFrame, m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Bayesian weighted mean per rated movie id, with catalog title and genres.

    weighted_mean = (R * v + C * m) / (v + m), where R is the movie's mean rating,
    v its count of non-null ratings and C the mean over all ratings. C enters the
    plan as a scalar subquery: a one-row aggregate Spark evaluates once and
    inlines, so nothing is collected and no cross join is needed. Ids missing
    from the catalog keep null details; catalog movies without ratings are absent.
    """
    v = nan_to_null("rating")
    return weigh(movies, ratings.groupBy("movieId").agg(F.sum(v).alias("__sum"), F.count(v).alias("count")), m)


def weigh(movies: DataFrame, sums: DataFrame, m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """The ranking from every movie's sum (``__sum``) and ``count`` of ratings."""
    # C is the sum of all ratings over their number, taken from the per-movie
    # sums, so the subquery shares the per-movie aggregate instead of
    # scanning the ratings again.
    overall = sums.select(F.sum("__sum") / F.sum("count")).scalar()
    stats = sums.select("movieId", (F.col("__sum") / F.col("count")).alias("rating"), "count")
    weighted = (F.col("rating") * F.col("count") + overall * F.lit(float(m))) / (F.col("count") + F.lit(float(m)))
    scored = stats.withColumn("weighted_mean", F.when(F.col("count") > 0, weighted))
    details = movies.select("movieId", "title", "genres")
    return scored.join(details, "movieId", "left").select("movieId", "rating", "count", "weighted_mean", "title", "genres")


def top_weighted(ranking: DataFrame, n: int | None = 20) -> DataFrame:
    """The ``n`` best movies by weighted mean (nulls last, ties by id)."""
    ordered = ranking.orderBy(F.col("weighted_mean").desc_nulls_last(), F.col("movieId").asc())
    return ordered.limit(n) if n is not None else ordered


def rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog movies with at least one rating row, each once, columns unchanged.

    The rated ids are de-duplicated map-side before the semi join, so the
    shuffle carries at most one row per movie and input partition.
    """
    rated_ids = ratings.select("movieId").distinct()
    return movies.join(rated_ids, "movieId", "left_semi")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (movieId, rating value); null and NaN ratings share the null bucket."""
    return ratings.select("movieId", nan_to_null("rating").alias("rating")).groupBy("movieId", "rating").count()


def lowest_rating_buckets(histogram: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` lowest-valued (movie, rating) buckets, most populous first within a value."""
    return (
        histogram.where(F.col("rating").isNotNull())
        .orderBy(F.col("rating").asc(), F.col("count").desc(), F.col("movieId").asc())
        .limit(n)
        .select("movieId", "rating", "count")
    )


def bucket_movie_ids(buckets: DataFrame) -> list[int]:
    """The movie ids of a bounded bucket list, in order, as Python integers."""
    return [int(r.movieId) for r in buckets.select("movieId").collect()]


def ratings_per_year(movies: DataFrame, ratings: DataFrame, after: int | None = None) -> DataFrame:
    """Rating rows of catalog movies per UTC calendar year, in year order.

    Ratings are first counted per (movieId, year) map-side, then kept only for
    catalog ids, then summed per year. The catalog check is an inner join with
    the distinct catalog ids rather than a semi join: the optimizer would push
    a semi join below the aggregate, onto the raw ratings, which is only cheap
    while the catalog can be broadcast. ``after`` keeps the years strictly
    greater than it.
    """
    if after is not None:
        # The same bound on the stored column reaches the scan, which then skips files and row groups of earlier years.
        ratings = ratings.where(F.col("timestamp") >= calendar.timegm((after + 1, 1, 1, 0, 0, 0)))
    per_movie_year = ratings.select("movieId", epoch_year("timestamp").alias("year")).groupBy("movieId", "year").count()
    if after is not None:
        per_movie_year = per_movie_year.where(F.col("year") > after)
    catalog_ids = movies.select("movieId").distinct()
    kept = per_movie_year.join(catalog_ids, "movieId", "inner")
    return kept.groupBy("year").agg(F.sum("count").cast("bigint").alias("count")).orderBy("year")


def head(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first ``n`` rows under an explicit order (a top-k, never a full sort)."""
    return df.orderBy(*order_by).limit(n)


def genre_year_trends(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Number, mean and share of ratings per genre and year. A rating counts fully in each genre of its movie.

    A movie without genres is in the genre null. Ratings are added up per movie before genres multiply them.
    """
    dated = clean_ratings(ratings).withColumn("year", epoch_year("timestamp")).where("rating IS NOT NULL AND year IS NOT NULL")
    per_movie = dated.groupBy("movieId", "year").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    known = per_movie.join(movies.select("movieId", "genres"), "movieId")
    names = F.array_distinct(F.filter(F.split("genres", r"\|"), lambda name: name != ""))
    genres = known.select("year", "n", "total", F.explode_outer(names).alias("genre")).groupBy("genre", "year")
    found = genres.agg(F.sum("n").alias("count"), (F.sum("total") / F.sum("n")).alias("avg_rating"))
    years = known.groupBy("year").agg(F.sum("n").alias("of_year"))
    return found.join(years, "year").select("genre", "year", "count", "avg_rating", (F.col("count") / F.col("of_year")).alias("share"))


def user_retention(ratings: DataFrame) -> DataFrame:
    """How many of the users who began in one month rate in each later one: cohort, months_later, users, share.

    Any row with a date between the years 1 and 9999 makes its user active in its UTC month.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / SECONDS_PER_DAY).try_cast("int"))
    month = F.when(F.year(day).between(1, 9999), F.year(day) * 12 + F.month(day) - 1)
    active = ratings.groupBy("userId").agg(F.collect_set(month).alias("months")).where(F.size("months") > 0)
    began = F.array_min("months")
    later = active.select(began.alias("began"), F.explode("months").alias("month"))
    counted = later.groupBy("began", (F.col("month") - F.col("began")).alias("months_later")).agg(F.count("*").alias("users"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("users"))).over(Window.partitionBy("began"))
    cohort = F.make_date(F.floor(F.col("began") / 12).cast("int"), F.col("began") % 12 + 1, F.lit(1))
    return counted.select(cohort.alias("cohort"), "months_later", "users", (F.col("users") / size).alias("share"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest finite rating of each movie, the highest among equal times: userId, movieId, rating, timestamp."""
    finite = ratings.where(F.abs("rating") < float("inf"))
    latest = finite.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("latest"))
    return latest.select("userId", "movieId", "latest.rating", "latest.timestamp")


def similar_movies(movies: DataFrame, ratings: DataFrame, n: int = 10, liked: float = 4.0, least_common: int = 5) -> DataFrame:
    """For every catalog movie, the ``n`` that most of the same users like, by the share of users who like both.

    Movies with fewer than ``least_common`` users can't reach that number with any other, so they are left out
    before users' movies are paired. Pairs are counted without the movies' numbers of users, which join those that are left.
    """
    likes = current_ratings(ratings).where(F.col("rating") >= liked).join(movies.select("movieId"), "movieId", "left_semi")
    fans = likes.groupBy("movieId").agg(F.count("userId").alias("fans")).where(F.col("fans") >= least_common)
    own = F.count("movieId").over(Window.partitionBy("userId"))
    likes = cut_lineage(likes.select("userId", "movieId").join(fans, "movieId").withColumn("own", own))
    pairs = liked_together(likes).groupBy("a_id", "b_id").agg(F.count("userId").alias("common")).where(F.col("common") >= least_common)
    for side in "ab":
        pairs = pairs.join(likes.groupBy(F.col("movieId").alias(f"{side}_id")).agg(F.max("fans").alias(f"{side}_fans")), f"{side}_id")
    share = F.col("common") / (F.col("a_fans") + F.col("b_fans") - F.col("common"))
    directions = F.array(*[F.struct(F.col(x).alias("movieId"), F.col(y).alias("similar_id")) for x, y in (("a_id", "b_id"), ("b_id", "a_id"))])
    ranked = Window.partitionBy("movieId").orderBy(F.desc("similarity"), F.desc("common"), "similar_id")
    placed = pairs.select("common", share.alias("similarity"), F.inline(directions)).withColumn("place", F.row_number().over(ranked).cast("bigint"))
    titles = movies.select(F.col("movieId").alias("similar_id"), F.col("title").alias("similar_title"))
    return placed.where(F.col("place") <= n).join(titles, "similar_id").select("movieId", "place", "similar_id", "similar_title", "common", "similarity")


def liked_together(likes: DataFrame, at_once: int = PAIRED_AT_ONCE) -> DataFrame:
    """Every two movies that a user likes, once: userId, a_id, b_id. In ``likes``, ``own`` is how many the user likes.

    The number of tasks follows from the number of pairs, which grows faster than the likes. A user with very many
    pairs has their movies dealt into blocks, each of which is paired with all of them. A block makes a quarter of
    ``at_once`` pairs, so that tasks which happen to get several blocks still stay near that number.
    """
    # With fewer partitions than the session's setting, Spark would shuffle the likes a second time to reach it.
    fewest = int(likes.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    tasks = max(fewest, (likes.agg(F.sum("own")).first()[0] or 0) // at_once + 1)
    blocks = F.floor(4 * F.col("own") * F.col("own") / at_once) + 1
    one = likes.select("userId", F.pmod(F.xxhash64("movieId"), blocks).alias("block"), F.col("movieId").alias("a_id"))
    other = likes.select("userId", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("block"), F.col("movieId").alias("b_id"))
    key = ["userId", "block"]
    return one.repartition(tasks, *key).join(other.repartition(tasks, *key), key).where(F.col("a_id") < F.col("b_id")).drop("block")
