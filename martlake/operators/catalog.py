"""Exploration of the video title catalog and the zip-code list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import long_english_date

# Window of catalog additions reported by titles_added_between (inclusive)
ADDED_FROM = "2020-06-01"
ADDED_TO = "2023-05-31"


def titles_by_type(titles: DataFrame) -> DataFrame:
    return titles.groupBy("type").agg(F.count(F.lit(1)).alias("title_count"))


def missing_directors(titles: DataFrame) -> DataFrame:
    """Titles whose director is NULL or exactly empty; blanks are not trimmed."""
    missing = F.col("director").isNull() | (F.col("director") == "")
    return titles.agg(F.count_if(missing).alias("missing_directors"))


def titles_by_rating(titles: DataFrame) -> DataFrame:
    return (titles.groupBy("rating").agg(F.count(F.lit(1)).alias("title_count"))
            .orderBy(F.col("title_count").desc(), F.col("rating").asc_nulls_first()))


def top_genre_lists(titles: DataFrame, k: int = 15) -> DataFrame:
    """Most common whole ``listed_in`` texts; genres are not split."""
    return (titles.groupBy("listed_in").agg(F.count(F.lit(1)).alias("title_count"))
            .orderBy(F.col("title_count").desc(), F.col("listed_in").asc_nulls_first()).limit(k))


def monthly_additions(titles: DataFrame, k: int = 15) -> DataFrame:
    """Titles added per (year, month) of parseable ``date_added``, the k latest months."""
    d = long_english_date("date_added")
    dated = titles.select(d.alias("d")).where(F.col("d").isNotNull())
    return (dated.groupBy(F.year("d").alias("year"), F.month("d").alias("month"))
            .agg(F.count(F.lit(1)).alias("title_count"))
            .orderBy(F.col("year").desc(), F.col("month").desc()).limit(k))


def average_seasons(titles: DataFrame) -> DataFrame:
    """Mean of the first integer in ``duration`` over TV shows that have one, 2 places."""
    shows = titles.where((F.col("type") == "TV Show") & F.col("duration").rlike(r"\d"))
    seasons = F.regexp_extract("duration", r"(\d+)", 1).try_cast("decimal(28,0)")
    # exact mean (sum / count in decimal) so half-up rounding sees the true value
    mean = F.try_divide(F.sum(seasons).cast("decimal(28,0)"), F.count(seasons).cast("decimal(20,0)"))
    return shows.agg(F.round(mean, 2).cast("double").alias("avg_seasons"))


def latest_in_genre(titles: DataFrame, text: str = "Horror", k: int = 10) -> DataFrame:
    """The k newest titles whose ``listed_in`` contains ``text`` (case-sensitive)."""
    return (titles.where(F.col("listed_in").contains(text))
            .select("title", "release_year", "listed_in")
            .orderBy(F.col("release_year").desc_nulls_last(), F.col("title").asc_nulls_first(),
                     F.col("listed_in").asc_nulls_first())
            .limit(k))


def lead_actor_titles(titles: DataFrame, actor: str, k: int = 5) -> DataFrame:
    """The k newest titles with ``actor`` billed first or second in ``cast``."""
    billed = F.split("cast", ",")
    first = F.trim(F.try_element_at(billed, F.lit(1)))
    second = F.trim(F.try_element_at(billed, F.lit(2)))
    hit = F.coalesce((first == actor) | (second == actor), F.lit(False))
    return (titles.where(F.col("cast").isNotNull() & hit)
            .select("title", "release_year", "cast")
            .orderBy(F.col("release_year").desc_nulls_last(), F.col("title").asc_nulls_first(),
                     F.col("cast").asc_nulls_first())
            .limit(k))


def titles_added_between(titles: DataFrame, start: str = ADDED_FROM, end: str = ADDED_TO) -> DataFrame:
    """All titles whose parsed ``date_added`` lies in [start, end]; raw text kept."""
    d = long_english_date("date_added")
    return (titles.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select("title", "date_added", "type"))


def title_lookup(titles: DataFrame, title) -> DataFrame:
    """Every row whose title equals ``title`` exactly (a string or a one-value Column)."""
    value = F.lit(title) if isinstance(title, str) else title
    return titles.where(F.col("title") == value)


def first_title(titles: DataFrame):
    """The title of the row with the lowest show_id, as a scalar subquery column."""
    return (titles.where(F.col("show_id").isNotNull())
            .agg(F.min_by("title", "show_id").alias("t")).scalar())


def zipcodes_per_city(zips: DataFrame) -> DataFrame:
    """Zip-code rows (not distinct codes) per city, largest first."""
    return (zips.groupBy("city").agg(F.count("zipcode").alias("zipcodes_02"))
            .orderBy(F.col("zipcodes_02").desc(), F.col("city").asc_nulls_first()))


def full_report(titles: DataFrame, actor: str) -> DataFrame:
    """Every catalog figure and listing in one table of (report, item, value).

    Counts have the counted value as item, single figures a NULL item, and listings one row
    per title with its release year.
    """
    def rows(report: str, df: DataFrame, item, value) -> DataFrame:
        return df.select(F.lit(report).alias("report"), item.cast("string").alias("item"), value.cast("double").alias("value"))

    none, count = F.lit(None), F.col("title_count")
    added = titles_added_between(titles).agg(F.count(F.lit(1)).alias("added"))
    parts = [
        rows("titles_by_type", titles_by_type(titles), F.col("type"), count),
        rows("titles_by_rating", titles_by_rating(titles), F.col("rating"), count),
        rows("top_genre_lists", top_genre_lists(titles), F.col("listed_in"), count),
        rows("monthly_title_additions", monthly_additions(titles), F.format_string("%04d-%02d", "year", "month"), count),
        rows("missing_directors", missing_directors(titles), none, F.col("missing_directors")),
        rows("average_show_seasons", average_seasons(titles), none, F.col("avg_seasons")),
        rows("titles_added_between", added, none, F.col("added")),
        rows("latest_horror_titles", latest_in_genre(titles), F.col("title"), F.col("release_year")),
        rows("lead_actor_titles", lead_actor_titles(titles, actor), F.col("title"), F.col("release_year")),
        rows("title_lookup", title_lookup(titles, first_title(titles)), F.col("title"), F.col("release_year")),
    ]
    return reduce(DataFrame.unionByName, parts)
