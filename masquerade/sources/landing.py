"""Landed customer CSV files: parse, validate, quarantine, and read accepted ones.

Senders deliver files with LF or CRLF line ends, quoted fields that span lines,
byte-order marks and the occasional broken record.  A small record splitter
runs inside ``mapInPandas``, so the work spreads over the cluster file by file.
It keeps every value exactly as written.  Where file bodies arrive as a column,
each bad record gets a reason; a folder of files must be good throughout.

The header must be exactly ``firstName,lastName,address,dateOfBirth,etl_date``.
A file's reason is the first that applies: ``header``, ``quoting`` (a quote
that never closes or is followed by something other than a comma or line end)
or ``field_count`` (a record without exactly five fields).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from masquerade.sources.files import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA

HEADER = ",".join(CUSTOMER_COLUMNS)
BOM = "﻿"
_FIELD_END = re.compile(r",|\r?\n")

PARSED_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("record_no", IntegerType())]
    + [StructField(c, StringType()) for c in CUSTOMER_COLUMNS]
    + [StructField("reason", StringType())]
)


class QuotingError(Exception):
    pass


def _quoted(text: str, i: int) -> tuple[str, int]:
    """Value of the quoted field starting at ``i`` and the index after its closing quote."""
    parts, j, n = [], i + 1, len(text)
    while True:
        k = text.find('"', j)
        if k < 0:
            raise QuotingError
        if k + 1 < n and text[k + 1] == '"':
            parts.append(text[j : k + 1])
            j = k + 2
            continue
        parts.append(text[j:k])
        return "".join(parts), k + 1


def _record(text: str, i: int) -> tuple[list[str | None], int]:
    """Fields of the record starting at ``i`` and the index where the next one starts."""
    fields: list[str | None] = []
    n = len(text)
    while True:
        if i < n and text[i] == '"':
            value, i = _quoted(text, i)
            fields.append(value)
            if i >= n:
                return fields, i
            if text[i] == ",":
                i += 1
                continue
            if text[i] == "\n":
                return fields, i + 1
            if text.startswith("\r\n", i):
                return fields, i + 2
            raise QuotingError
        m = _FIELD_END.search(text, i)
        end = n if m is None else m.start()
        fields.append(text[i:end] or None)
        if m is None:
            return fields, n
        if m.group() == ",":
            i = m.end()
            if i >= n:
                fields.append(None)
                return fields, n
            continue
        return fields, m.end()


def split_csv(body: str) -> Iterator[tuple[int | None, list[str | None] | None, str | None]]:
    """(record_no, fields, reason) of each record of one file, in order.

    A bad record has a reason and no fields.  A wrong header gives one row
    without a number, and a record with a quoting error absorbs the rest of the
    file.
    """
    i = len(BOM) if body.startswith(BOM) else 0
    newline = body.find("\n", i)
    header = body[i:] if newline < 0 else body[i:newline]
    if header.removesuffix("\r") != HEADER:
        yield None, None, "header"
        return
    i = len(body) if newline < 0 else newline + 1
    no = 0
    while i < len(body):
        no += 1
        try:
            fields, i = _record(body, i)
        except QuotingError:
            yield no, None, "quoting"
            return
        if len(fields) == len(CUSTOMER_COLUMNS):
            yield no, fields, None
        else:
            yield no, None, "field_count"


_FLUSH_ROWS = 10_000
"""Parsed rows held in Python before they are handed back to Spark."""


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse each file of each Arrow batch, yielding parsed rows in bounded chunks."""
    rows = (
        (file_id, no, *(fields or [None] * len(CUSTOMER_COLUMNS)), why)
        for pdf in batches
        for file_id, body in zip(pdf["file_id"], pdf["body"])
        for no, fields, why in split_csv(body)
    )
    while chunk := list(islice(rows, _FLUSH_ROWS)):
        out = pd.DataFrame(chunk, columns=PARSED_SCHEMA.names)
        yield out.astype({"file_id": "int64", "record_no": "Int32"})


def parse_files(files: DataFrame) -> DataFrame:
    """One row per record or rejected file of (file_id, body) rows.

    Columns: file_id, record_no (NULL for a whole rejected file), the five
    customer fields (NULL for a bad row; an empty unquoted field is NULL) and
    reason (NULL for a good record).
    """
    return files.select("file_id", "body").mapInPandas(_parse_batches, PARSED_SCHEMA)


def validation_report(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file: status, reason, parsed record count of accepted files, declared count."""
    per_file = parsed.groupBy("file_id").agg(
        F.max((F.col("reason") == "header").cast("int")).alias("_h"),
        F.max((F.col("reason") == "quoting").cast("int")).alias("_q"),
        F.max((F.col("reason") == "field_count").cast("int")).alias("_f"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_good"),
    )
    joined = files.select("file_id", "file_name", "declared_rows").join(per_file, "file_id", "left")
    reason = (
        F.when(F.col("_h") == 1, F.lit("header"))
        .when(F.col("_q") == 1, F.lit("quoting"))
        .when(F.col("_f") == 1, F.lit("field_count"))
    )
    return joined.select(
        "file_id",
        "file_name",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.coalesce(F.col("_good"), F.lit(0))).cast("int").alias("records"),
        F.col("declared_rows").cast("int").alias("declared_rows"),
    )


def accepted_records(parsed: DataFrame, report: DataFrame) -> DataFrame:
    """Good records of accepted files, with their file id and record number."""
    ok = report.where(F.col("status") == "accepted").select("file_id")
    return parsed.where(F.col("reason").isNull()).join(ok, "file_id", "left_semi").drop("reason")


def declared_count_check(report: DataFrame) -> DataFrame:
    accepted = report.where(F.col("status") == "accepted")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.col("records"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return accepted.select("file_id", "declared_rows", "records", status.alias("status"))


def _good_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each file, in bounded chunks; the first bad one raises."""

    def records() -> Iterator[list[str | None]]:
        for pdf in batches:
            for file, body in zip(pdf["file"], pdf["value"]):
                for no, fields, why in split_csv(body):
                    if why:
                        raise ValueError(f"malformed landed CSV ({why}): record {no} of {file}")
                    yield fields

    rows = records()
    while chunk := list(islice(rows, _FLUSH_ROWS)):
        yield pd.DataFrame(chunk, columns=list(CUSTOMER_COLUMNS))


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of landed customer CSV files as five strings, failing on any bad file.

    A file is read whole by one task and must fit into its memory: Spark's own
    CSV reader takes a file that ends inside a quoted value, or that has a blank
    after a closing quote, for a good one.  Values stay exactly as written; the
    rules are those of :func:`split_csv`.  Empty files hold no records.
    """
    texts = spark.read.text(path, wholetext=True).where("value != ''")
    return texts.select("value", F.col("_metadata.file_path").alias("file")).mapInPandas(_good_records, CUSTOMER_SCHEMA)
