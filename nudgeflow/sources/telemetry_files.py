"""Ordinary telemetry files: headed, comma-separated text from any tool.

Files of one folder may differ in their columns and in the columns' order. Those
with the same header are read together, and the groups are united by column name.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType, StructField, StructType

from .tables import TELEMETRY

#: Fields that stand for a missing value.
NULL_TEXTS = (
    "", "NA", "<NA>", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "NaN", "nan", "-NaN", "-nan",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN", "NULL", "null", "None",
)
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
#: Headers read at the same time.
HEADER_READERS = 16

_OPTIONS = {
    "escape": '"',
    "multiLine": True,  # quoted fields may hold line breaks
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # An unquoted empty field reads as this marker and so as NULL, while a quoted
    # "" stays an empty string.
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The folder's files, grouped by the names in their first line. Empty files are left out."""
    paths = [row["path"] for row in spark.read.format("binaryFile").load(folder).select("path").collect()]

    def header(path: str) -> tuple[str, ...]:
        names = spark.read.options(**_OPTIONS).option("header", True).csv(path).columns
        return tuple(name.strip("﻿ \t") for name in names)

    groups = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        for path, names in zip(paths, readers.map(header, paths)):
            if names:
                groups[names].append(path)
    return dict(groups)


def _typed(name: str, kind: DataType) -> Column:
    """The text column as ``kind``; text that can't be read fails the job."""
    text = F.col(f"`{name}`")
    if isinstance(kind, StringType):
        return text
    # Tools that hold whole numbers with gaps as floats write 1.0 for 1.
    value = F.regexp_replace(text, r"\.0*\s*$", "") if isinstance(kind, (IntegerType, LongType)) else text
    value = value.try_cast(kind)
    problem = F.concat(F.lit(f"{name} can't be read as {kind.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(problem).cast(kind)).otherwise(value)


def read_telemetry_files(
    spark: SparkSession,
    folder: str,
    null_texts: Sequence[str] = NULL_TEXTS,
    extra_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """All rows of the headed text files in ``folder``, columns matched by name.

    The telemetry columns come first, then others in order of name. A column
    that a file lacks is NULL in its rows. Fields that equal one of
    ``null_texts`` are NULL; other text stays as it is. Times may have a blank
    or a ``T`` before the hour, and up to six decimals. Other columns have the
    type named in ``extra_types``; without it, those that hold only numbers are
    doubles, which costs one more pass over the files, and the rest are text.

    A missing folder fails, and so does a time or number that can't be read.
    """
    known = {field.name: field.dataType for field in TELEMETRY.fields}
    groups = files_by_header(spark, folder)
    extra = sorted({name for names in groups for name in names} - set(known))
    columns = [*known, *extra]
    rows = spark.createDataFrame([], StructType([StructField(name, StringType()) for name in columns]))
    for names, paths in sorted(groups.items()):
        text = StructType([StructField(name, StringType()) for name in names])
        part = spark.read.schema(text).options(**_OPTIONS).option("header", True).csv(paths)
        rows = rows.unionByName(part, allowMissingColumns=True)
    rows = rows.select(*[F.when(~F.col(f"`{c}`").isin(*null_texts), F.col(f"`{c}`")).alias(c) for c in columns]) if null_texts else rows

    types = dict(known)
    if extra_types is None and extra:
        numbers = [F.min(F.col(f"`{name}`").rlike(NUMBER)).alias(name) for name in extra]
        extra_types = {name: "double" for name, all_numbers in rows.agg(*numbers).first().asDict().items() if all_numbers}
    for name in extra:
        types[name] = DataType.fromDDL((extra_types or {}).get(name, "string"))
    return rows.select(*[_typed(name, types[name]).alias(name) for name in columns])
