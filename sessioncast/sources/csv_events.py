"""Event tables from CSV files with a header."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.session import use_utc
from sessioncast.sources.tables import EVENT_COLUMNS, MissingColumnsError

# Field texts that stand for a missing value, besides the empty field.
NULL_TEXTS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]
TYPES = {
    "timestamp_utc": "timestamp",
    "event_index": "bigint",
    "session_length": "bigint",
    "time_spent_sec": "double",
    "price": "double",
    "is_conversion": "int",
}


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a field may hold a line break: then some line has an odd number of quotes.

    Lines of white space alone count too, as they are only kept where files are read whole.
    """
    odd = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where((odd % 2 == 1) | (F.col("value").rlike(r"^\s+$"))).isEmpty()


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files in ``path`` by their header line.  Files without any text are left out."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    # Within a file's first block, these numbers rise from line to line.
    lines = lines.where("file_block_start = 0 AND trim(value) <> ''").withColumn("line", F.monotonically_increasing_id())
    found = lines.groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
    headers: dict[str, list[str]] = {}
    for row in found.orderBy("file_path").collect():
        headers.setdefault(row["header"], []).append(row["file_path"])
    return headers


def read_csv_texts(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of all CSV files in ``path`` as text, found by the header of each file.

    Files may order their columns differently and have further ones, which
    are ignored.  Of columns with equal names the first one counts.  A header is one
    line.  A file without one of the columns is an error that names both.
    """
    headers = file_headers(spark, path)
    if not headers:
        raise MissingColumnsError(f"{path} holds no file with a header")
    whole = spans_lines(spark, path)  # else Spark can divide large files among tasks
    parts = []
    for header, files in headers.items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        missing = [c for c in columns if c not in names]
        if missing:
            raise MissingColumnsError(f"{files[0]} is missing columns: {', '.join(missing)}")
        fields = [f"`{name if name in columns and names.index(name) == i else f'other {i}'}` string" for i, name in enumerate(names)]
        part = spark.read.csv(path, schema=", ".join(fields), header=True, multiLine=whole, quote='"', escape='"')
        if len(headers) > 1:  # Spark skips the other files before it opens them
            part = part.where(F.col("_metadata.file_path").isin(files))
        parts.append(part.select(columns))
    return reduce(DataFrame.unionByName, parts)


def read_csv_events(spark: SparkSession, path: str) -> DataFrame:
    """Typed events of the CSV files in ``path``, ordered by session and event index.

    Columns are found by the header names of each file; others are ignored.  Text stays as
    it is but for ``NULL_TEXTS``.  Times without an offset are UTC.  A missing
    path or column is an error that names it, and so is a value of the wrong type.
    """
    use_utc(spark)
    lines = read_csv_texts(spark, path, EVENT_COLUMNS)
    texts = {c: F.when(~F.col(c).isin("", *NULL_TEXTS), F.col(c)) for c in EVENT_COLUMNS}
    typed = [text.cast(TYPES.get(c, "string")).alias(c) for c, text in texts.items()]
    return lines.select(*typed).orderBy("session_id", "event_index")
