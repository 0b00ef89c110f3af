"""Rating statistics that grow with their table: every delivered file is read once.

A delivery is reduced to counts by movie, rating value and year, from which all statistics follow: sums and
means, histograms and yearly numbers. The counts go to a folder of their own, and one line in the list of
deliveries makes them valid. A job that is cut short before that line leaves nothing that counts, and takes the
file in again at the next start. Only one job at a time may take deliveries into a store.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import epoch_year
from tessera.operators.ratings import DEFAULT_PRIOR_WEIGHT, nan_to_null, weigh

COUNTS = "movieId bigint, rating double, year bigint, ratings bigint"
DELIVERY = "delivery int, name string, counts string"


def deliveries(spark: SparkSession, store: str) -> DataFrame:
    """The files taken in so far: their number in order of arrival, name and folder of counts."""
    try:
        return spark.read.schema(DELIVERY).parquet(f"{store}/deliveries")
    except AnalysisException:  # nothing has been taken in yet
        return spark.createDataFrame([], DELIVERY)


def take_in(spark: SparkSession, store: str, name: str, ratings: DataFrame) -> int | None:
    """Add the ratings of the delivered file ``name``; its number, or None if that name was taken in before.

    A repeated name is not read, whatever it holds. Repeated rows count each, and NaN ratings count as null.
    """
    known = deliveries(spark, store)
    if not known.where(F.col("name") == name).isEmpty():
        return None
    number = known.count() + 1
    counts = f"{store}/counts/{uuid.uuid4().hex}"
    by = ["movieId", nan_to_null("rating").alias("rating"), epoch_year("timestamp").alias("year")]
    ratings.groupBy(*by).agg(F.count("*").alias("ratings")).write.parquet(counts)
    spark.createDataFrame([(number, name, counts)], DELIVERY).coalesce(1).write.mode("append").parquet(f"{store}/deliveries")
    return number


def stored_counts(spark: SparkSession, store: str, until: int | None = None) -> DataFrame:
    """Ratings by movie, value and year over all deliveries, or the first ``until`` of them."""
    taken = deliveries(spark, store)
    folders = [row.counts for row in (taken if until is None else taken.where(F.col("delivery") <= until)).collect()]
    if not folders:
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(*folders).groupBy("movieId", "rating", "year").agg(F.sum("ratings").alias("ratings"))


def ranking(movies: DataFrame, counts: DataFrame, m: float = DEFAULT_PRIOR_WEIGHT) -> DataFrame:
    """Weighted ranking of all movies met so far."""
    rated = F.when(F.col("rating").isNotNull(), F.col("ratings"))
    sums = counts.groupBy("movieId").agg(F.sum(F.col("rating") * F.col("ratings")).alias("__sum"), F.coalesce(F.sum(rated), F.lit(0)).alias("count"))
    return weigh(movies, sums, m)


def histogram(counts: DataFrame) -> DataFrame:
    """Number of ratings per movie and value."""
    return counts.groupBy("movieId", "rating").agg(F.sum("ratings").alias("count"))


def per_year(movies: DataFrame, counts: DataFrame) -> DataFrame:
    """Number of ratings of catalog movies per year."""
    yearly = counts.groupBy("movieId", "year").agg(F.sum("ratings").alias("ratings"))
    return yearly.join(movies.select("movieId"), "movieId", "left_semi").groupBy("year").agg(F.sum("ratings").alias("count"))
