"""CSV and Parquet folders.

CSV options are paired so that whatever the writer produces the reader takes
back unchanged: double quotes escaped by doubling on both sides, no trimming on
write, quoted fields allowed to span lines.  CSV cannot tell an empty string
from NULL; both are written as an empty field and read back as NULL unless a
``null_token`` is given, which then marks NULL explicitly.

Multi-line CSV files cannot be split, so parallel reads come from many files:
writers cap the records per file.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from masquerade.operators.records import cluster_by_load_date, stamp_load_date

CUSTOMER_COLUMNS = ("firstName", "lastName", "address", "dateOfBirth", "etl_date")
CUSTOMER_SCHEMA = StructType([StructField(c, StringType(), True) for c in CUSTOMER_COLUMNS])
RELEASE_COLUMNS = ("rowNumber", "firstName", "lastName", "address", "dateOfBirth")
MAX_RECORDS_PER_FILE = 1_000_000


def reader_options(null_token: str | None) -> dict[str, str]:
    """Options that read back what :func:`write_csv` wrote with the same token."""
    opts = {
        "header": "true",
        "multiLine": "true",
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    if null_token is not None:
        opts.update(nullValue=null_token, emptyValue="")
    return opts


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = CUSTOMER_SCHEMA,
    null_token: str | None = None,
) -> DataFrame:
    """Read CSV with a header; fail on the first malformed record.

    With a schema (the five customer strings by default) the header must name
    exactly its columns in order.  Without one, the header's own columns are
    read as strings.
    """
    reader = spark.read.options(**reader_options(null_token))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_csv(
    df: DataFrame,
    path: str,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
    null_token: str | None = None,
) -> None:
    """Overwrite ``path`` with CSV: a header in every file, at most the given records per file."""
    writer = df.write.mode("overwrite").options(
        header="true",
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        maxRecordsPerFile=str(int(max_records_per_file)),
    )
    if null_token is None:
        writer = writer.option("emptyValue", "")
    else:
        writer = writer.option("nullValue", null_token)
    writer.csv(path)


def read_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read Parquet with its stored schema."""
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def export_parquet(df: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> int:
    """Overwrite a flat Parquet folder, rows of one etl_date written together; returns 0.

    Fails before writing anything when the rows have no ``etl_date``.
    """
    clustered = cluster_by_load_date(df, "etl_date")
    clustered.write.mode("overwrite").option(
        "maxRecordsPerFile", str(int(max_records_per_file))
    ).parquet(path)
    return 0


def records_frame(spark: SparkSession, rows: Iterable[Mapping[str, object]] | DataFrame) -> DataFrame:
    """Customer records as a table with columns in the customer order (no etl_date).

    A list of dicts is laid out by column name, never by the dicts' key
    order, and small lists only belong on this path: large inputs should come
    as a DataFrame.
    """
    cols = CUSTOMER_COLUMNS[:4]
    if isinstance(rows, DataFrame):
        return rows.select(*cols)
    data = [tuple(None if r.get(c) is None else str(r.get(c)) for c in cols) for r in rows]
    schema = StructType([StructField(c, StringType(), True) for c in cols])
    return spark.createDataFrame(data, schema)


def land_records(
    spark: SparkSession,
    rows: Iterable[Mapping[str, object]] | DataFrame,
    path: str,
    day,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> DataFrame:
    """Stamp records with load day ``day`` and overwrite ``path`` with them as CSV.

    Returns the rows read back from the written folder.
    """
    stamped = stamp_load_date(records_frame(spark, rows), day).select(*CUSTOMER_COLUMNS)
    write_csv(cluster_by_load_date(stamped), path, max_records_per_file)
    return read_csv(spark, path)
