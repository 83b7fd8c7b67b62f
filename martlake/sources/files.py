"""File and table sources and sinks.

CSV files have a header line and doubled quotes inside quoted fields.  What ``csv_sink``
writes, ``csv_scan`` reads back unchanged: a missing value is an empty field, an empty text
a pair of quotes, and outer spaces and line breaks stay.
Writers replace their target (``mode="overwrite"``) unless they append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Texts that spreadsheet and data-frame exports write for a missing value
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
                   "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
CSV_LAYOUT = {"header": True, "escape": '"', "lineSep": "\n"}
# An empty field is read as this text, which no file holds, so that it differs from "".
NO_VALUE = "\ufdd0"
# A file is read by one task, so large tables are written as many files.
CSV_ROWS_IN_FILE = 1_000_000


def csv_scan(spark: SparkSession, path: str, schema=None, null_tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Read CSV with a header; empty fields and texts equal to a null token are NULL.

    Fields are read as text and converted after the tokens are gone, so an ``NA`` in a
    number column leaves the others numbers.  With a schema, columns are matched by name and
    absent ones are left out, for the caller to check.  Without one, a column whose values
    all are numbers becomes BIGINT or DOUBLE.  Quoted line breaks are kept, so a file is read
    by one task: large exports should be many files.
    """
    raw = (spark.read.options(**CSV_LAYOUT, multiLine=True, nullValue=NO_VALUE, emptyValue="").csv(path))
    texts = raw.select(*[F.when(~F.col(f"`{c}`").isin(*null_tokens), F.col(f"`{c}`")).alias(c) if null_tokens else F.col(f"`{c}`")
                         for c in raw.columns])
    if schema is None:
        types = _number_types(texts)
    else:
        declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        types = {f.name: f.dataType for f in declared.fields if f.name in texts.columns}
    return texts.select(*[F.col(f"`{c}`").cast(kind).alias(c) for c, kind in types.items()])


def _number_types(texts: DataFrame) -> dict[str, str]:
    """The narrowest of BIGINT, DOUBLE and STRING that holds every value of each column."""
    fits = texts.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(kind).isNull()).alias(f"{i} {kind}")
                       for i, c in enumerate(texts.columns) for kind in ("bigint", "double")]).first()
    return {c: next((kind for kind in ("bigint", "double") if fits[f"{i} {kind}"] == 0), "string")
            for i, c in enumerate(texts.columns)}


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV that ``csv_scan`` reads back without loss; times keep their microseconds.

    The files hold ``CSV_ROWS_IN_FILE`` rows at most and are compressed with gzip.
    """
    (df.write.mode(mode).options(**CSV_LAYOUT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                                 compression="gzip", maxRecordsPerFile=CSV_ROWS_IN_FILE,
                                 timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write compressed Parquet, optionally partitioned into ``col=value`` folders."""
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def partitioned_write(df: DataFrame, path: str, by, mode: str = "overwrite") -> None:
    """Write Parquet partitioned by ``by``, one set of files per partition value.

    Rows are first clustered by the partition columns so each task writes few
    partition folders.  The clustering is a rebalance, so adaptive execution cuts a
    large partition value into several tasks.  An overwrite replaces the whole folder,
    whatever the session's partition overwrite mode.
    """
    by = list(by)
    (df.hint("rebalance", *[F.col(c) for c in by]).write.mode(mode).option("compression", "zstd")
     .option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path))


def table_replace(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace a catalog table's schema and rows."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def create_table_as(spark: SparkSession, name: str, query: str, location: str | None = None) -> DataFrame:
    """Drop the table if present, then store the result of a SQL query as the table."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} USING parquet{where} AS {query}")
    return spark.table(name)


def table_append(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create the table with the frame's schema if absent, then append the rows."""
    writer = df.write.mode("append").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def store_report(spark: SparkSession, figures: dict, path: str) -> DataFrame:
    """Store a job's figures as a table of one row beside its output."""
    parquet_sink(spark.range(1).select(*[F.lit(value).alias(name) for name, value in figures.items()]), path)
    return spark.read.parquet(path)


def data_file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Total bytes of the data files under a written folder, as one row (bytes, files).

    Hidden and bookkeeping files (``_SUCCESS``, ``.crc``) are not data and are
    left out; sizes come from the file listing, not from reading contents.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
               .load(path).select("path", "length"))
    data = listing.where(~F.element_at(F.split("path", "/"), -1).rlike(r"^[._]"))
    return data.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
                    F.count(F.lit(1)).alias("files"))
