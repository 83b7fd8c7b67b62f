"""Catalog and zip-code queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import catalog as ops
from martlake.sources import csv_scan, read_table
from martlake.sources.tables import schema_of

# Actor looked up by lead_actor_titles
LEAD_ACTOR = "Dario Velcourt"

_LONG_DATE = ("(CASE WHEN regexp_full_match(trim(date_added, ' '), '(January|February|March|April|May|June|"
              "July|August|September|October|November|December) \\d{1,2}, \\d{4}') "
              "THEN try_strptime(trim(date_added, ' '), '%B %d, %Y')::DATE END)")


def titles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of titles per type, NULL type as one group."""
    return ops.titles_by_type(read_table(spark, data_dir, "titles"))


TITLES_BY_TYPE_SQL = "SELECT type, count(*) AS title_count FROM titles GROUP BY type"


def missing_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with a NULL or empty director."""
    return ops.missing_directors(read_table(spark, data_dir, "titles"))


MISSING_DIRECTORS_SQL = ("SELECT count(*) FILTER (WHERE director IS NULL OR director = '') "
                         "AS missing_directors FROM titles")


def titles_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per exact rating value, most common first."""
    return ops.titles_by_rating(read_table(spark, data_dir, "titles"))


TITLES_BY_RATING_SQL = "SELECT rating, count(*) AS title_count FROM titles GROUP BY rating"


def top_genre_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen most common whole genre lists."""
    return ops.top_genre_lists(read_table(spark, data_dir, "titles"), 15)


TOP_GENRE_LISTS_SQL = """
SELECT listed_in, count(*) AS title_count FROM titles GROUP BY listed_in
ORDER BY title_count DESC, listed_in ASC NULLS FIRST LIMIT 15
"""


def monthly_title_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles added per month, the fifteen latest months."""
    return ops.monthly_additions(read_table(spark, data_dir, "titles"), 15)


MONTHLY_TITLE_ADDITIONS_SQL = f"""
SELECT year(d)::INT AS year, month(d)::INT AS month, count(*) AS title_count
FROM (SELECT {_LONG_DATE} AS d FROM titles) WHERE d IS NOT NULL
GROUP BY 1, 2 ORDER BY year DESC, month DESC LIMIT 15
"""


def average_show_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average season count of TV shows, 2 places."""
    return ops.average_seasons(read_table(spark, data_dir, "titles"))


AVERAGE_SHOW_SEASONS_SQL = """
SELECT round(avg(CAST(regexp_extract(duration, '(\\d+)', 1) AS HUGEINT)), 2)::DOUBLE AS avg_seasons
FROM titles WHERE type = 'TV Show' AND regexp_matches(duration, '\\d')
"""


def latest_horror_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten newest titles whose genre list mentions Horror."""
    return ops.latest_in_genre(read_table(spark, data_dir, "titles"), "Horror", 10)


LATEST_HORROR_TITLES_SQL = """
SELECT title, release_year, listed_in FROM titles WHERE contains(listed_in, 'Horror')
ORDER BY release_year DESC NULLS LAST, title ASC NULLS FIRST, listed_in ASC NULLS FIRST LIMIT 10
"""


def lead_actor_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest titles with the actor billed first or second."""
    return ops.lead_actor_titles(read_table(spark, data_dir, "titles"), LEAD_ACTOR, 5)


LEAD_ACTOR_TITLES_SQL = f"""
SELECT title, release_year, "cast" FROM titles
WHERE "cast" IS NOT NULL AND (trim(string_split("cast", ',')[1], ' ') = '{LEAD_ACTOR}'
   OR coalesce(trim(string_split("cast", ',')[2], ' ') = '{LEAD_ACTOR}', false))
ORDER BY release_year DESC NULLS LAST, title ASC NULLS FIRST, "cast" ASC NULLS FIRST LIMIT 5
"""


def titles_added_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles added from 2020-06-01 to 2023-05-31 inclusive."""
    return ops.titles_added_between(read_table(spark, data_dir, "titles"))


TITLES_ADDED_BETWEEN_SQL = f"""
SELECT title, date_added, type FROM titles
WHERE {_LONG_DATE} BETWEEN DATE '2020-06-01' AND DATE '2023-05-31'
"""


def title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows sharing the exact title of the lowest show_id."""
    titles = read_table(spark, data_dir, "titles")
    return ops.title_lookup(titles, ops.first_title(titles))


TITLE_LOOKUP_SQL = """
SELECT * FROM titles WHERE title = (SELECT arg_min(title, show_id) FROM titles)
"""


def zipcodes_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip-code rows per city, largest first."""
    return ops.zipcodes_per_city(read_table(spark, data_dir, "zip_areas"))


ZIPCODES_PER_CITY_SQL = "SELECT city, count(zipcode) AS zipcodes_02 FROM zip_areas GROUP BY city"


def catalog_csv_report(spark: SparkSession, csv_path: str) -> DataFrame:
    """All catalog figures and listings from the raw CSV export, in which empty texts are missing values."""
    titles = csv_scan(spark, csv_path, schema_of("titles"), null_tokens=("",))
    return ops.full_report(titles, LEAD_ACTOR)
