"""CSV files with a header that give back every value written to them.

Null is an empty field and empty text a quoted one. Quotes are doubled, and
text keeps its spaces, line breaks and other characters. Numbers and times keep
all digits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

#: Most rows of a written file. Files are read whole by one task each, see :func:`header`.
FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**FORMAT, lineSep="\n", maxRecordsPerFile=FILE_ROWS).csv(path)


def header(spark: SparkSession, path: str) -> tuple[list[str], dict[str, str]]:
    """Column names of CSV files, and the options that read their lines.

    Lines may end in a line feed or in a carriage return and a line feed.
    Either may also stand within quotes. Such files are not split, so a large
    feed needs many of them.
    """
    names = spark.read.options(**FORMAT, multiLine="true", lineSep="\n").csv(path).columns
    if names and names[-1].endswith("\r"):
        return [*names[:-1], names[-1][:-1]], {**FORMAT, "multiLine": "true"}
    return names, {**FORMAT, "multiLine": "true", "lineSep": "\n"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files of :func:`write_csv` with the columns and types of ``schema``, found by name.

    A value that is not of its column's type fails the job, as does a missing column.
    """
    names, options = header(spark, path)
    missing = [c for c in schema.names if c not in names]
    if missing:
        raise ValueError(f"{path}: missing column(s) {missing}")
    stored = T.StructType([schema[n] if n in schema.names else T.StructField(n, T.StringType()) for n in names])
    # Read as this instead of null; no file can hold a text made up just now.
    empty = uuid.uuid4().hex
    rows = spark.read.schema(stored).options(**options, mode="FAILFAST", emptyValue=empty).csv(path)
    texts = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.when(F.col(n) == empty, "").otherwise(F.col(n)).alias(n) if n in texts else F.col(n) for n in schema.names])
