"""Validation and cleaning of the raw shop tables.

Checks never collect rows: duplicate detection counts by key and joins back,
so a key shared by many rows is pre-aggregated on the map side instead of
gathered into one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions import iso_date, iso_timestamp, standard_city
from martlake.sources.tables import REQUIRED_COLUMNS


class MissingColumnsError(ValueError):
    """A table lacks columns its jobs need."""


def missing_columns(df: DataFrame, names) -> list[str]:
    present = set(df.columns)
    return [n for n in names if n not in present]


def require_columns(df: DataFrame, names, table: str = "table") -> DataFrame:
    """Return ``df`` unchanged, or raise if any named column is absent (extra columns are fine)."""
    missing = missing_columns(df, names)
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def column_report(spark, tables: dict[str, DataFrame], required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per (table_name, column_name) required, with ``present``; reads only schemas."""
    rows = [(t, c, c in set(tables[t].columns)) for t, cols in required.items() for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def duplicate_rows(df: DataFrame, keys=("email",)) -> DataFrame:
    """Every row whose key equals another row's key; NULL keys match each other.

    Counts per key are pre-aggregated, then the repeated keys are semi-joined back
    with NULL-safe equality, so a very common key never lands in one window.
    """
    keys = list(keys)
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select(*[F.col(k).alias(f"_dup_{k}") for k in keys]))
    cond = [df[k].eqNullSafe(repeated[f"_dup_{k}"]) for k in keys]
    return df.join(repeated, cond, "left_semi")


def invalid_orders_predicate():
    return ((F.col("quantity") <= 0) | (F.col("unit_price") < 0) | F.col("customer_id").isNull())


def invalid_orders(orders: DataFrame) -> DataFrame:
    """Lines with quantity <= 0, price < 0 or no customer; a NULL quantity or price alone is not flagged."""
    return orders.where(invalid_orders_predicate())


def valid_orders(orders: DataFrame) -> DataFrame:
    """Lines with quantity > 0, price >= 0, an order id and a customer (price 0 is valid)."""
    return orders.where((F.col("quantity") > 0) & (F.col("unit_price") >= 0)
                        & F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())


def drop_null_keys(df: DataFrame, keys) -> DataFrame:
    return df.dropna(subset=list(keys))


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs in the given columns by constant defaults."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults
                       else F.col(c) for c in df.columns])


def keep_first(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the row that sorts first on ``order_by`` (ascending).

    Done as a grouped ``min`` over a struct led by the ordering columns, which is
    combined on the map side, so a key holding most of the rows costs no more
    than any other.  Ties on ``order_by`` fall to the remaining columns.
    """
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order_by, *rest)).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c)
                           for c in df.columns])


def standardize_city(df: DataFrame, col: str = "city") -> DataFrame:
    """Strip outer white space and title-case the city; no-op when the column is absent."""
    if col not in df.columns:
        return df
    return df.withColumn(col, standard_city(col))


def coerce_dates(df: DataFrame, cols) -> DataFrame:
    return df.select(*[iso_date(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_timestamps(df: DataFrame, cols) -> DataFrame:
    return df.select(*[iso_timestamp(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def clean_shoppers(shoppers: DataFrame) -> DataFrame:
    """Standard cities, parsed sign-up dates, no NULL id or email, lowest id kept per exact email."""
    df = coerce_dates(standardize_city(shoppers), ["signup_date"])
    df = drop_null_keys(df, ["customer_id", "email"])
    return keep_first(df, ["email"], ["customer_id"]).select(
        "customer_id", "customer_name", "email", "city", "signup_date")


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Valid lines with parsed dates and missing status as UNKNOWN; repeats stay."""
    df = valid_orders(purchases)
    df = coerce_dates(df, ["order_date"])
    return fill_missing(df, {"payment_status": "UNKNOWN"})


def clean_products(products: DataFrame) -> DataFrame:
    return drop_null_keys(products, ["product_id"])


def clean_web_events(events: DataFrame) -> DataFrame:
    """Events with an id, a customer and an exact, real timestamp; repeats stay."""
    df = coerce_timestamps(events, ["event_timestamp"])
    return drop_null_keys(df, ["event_id", "customer_id", "event_timestamp"])


def city_spellings(shoppers: DataFrame) -> DataFrame:
    """Each distinct non-NULL raw city text with its standardized form."""
    raw = shoppers.where(F.col("city").isNotNull()).select(F.col("city").alias("raw_city")).distinct()
    return raw.select("raw_city", standard_city("raw_city").alias("city"))
