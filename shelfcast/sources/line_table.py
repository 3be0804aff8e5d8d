"""The stored table of sales lines, one row per receipt line, kept current by merging deliveries.

Lines are split into buckets by a hash of their key. A merge reads and rewrites
only the buckets that the delivery touches; all others keep their files. The
merged buckets are first written beside the table and then put in place, so
that no file is read and replaced at once, and a merge that failed can simply
be run again.

Buckets follow the hash by which Spark spreads rows. Rows that were spread by
:meth:`LineTable.spread` are therefore shuffled once, however many steps by line
follow, and each task writes one bucket.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.cleaning import LINE_KEY, latest_line_versions, upsert_lines
from shelfcast.sources.schemas import CLEAN_SALES, CLEAN_SALES_COLUMNS

_STORED = T.StructType([*CLEAN_SALES.fields, T.StructField("bucket", T.IntegerType())])


@dataclass(frozen=True)
class LineTable:
    """Lines under ``root``. ``buckets`` must stay the same for the life of a table."""

    root: str
    buckets: int = 64

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    def bucket(self) -> Column:
        return F.pmod(F.hash(*LINE_KEY), F.lit(self.buckets)).cast("int")

    def partitions(self, spark: SparkSession) -> int:
        """A multiple of ``buckets``, at least as many as a shuffle has."""
        return self.buckets * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Bring all rows of a receipt line together, raw or clean, in the way a merge needs them."""
        return rows.repartition(self.partitions(rows.sparkSession), *LINE_KEY)

    def read(self, spark: SparkSession) -> DataFrame:
        """All lines, in the columns of clean sales; none before the first merge."""
        return self._stored(spark).select(*CLEAN_SALES_COLUMNS)

    def _stored(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(_STORED).parquet(self.lines)
        except AnalysisException as exc:
            if (exc.getCondition() or "").startswith("PATH_NOT_FOUND"):
                return spark.createDataFrame([], _STORED)
            raise

    def merge(self, clean: DataFrame) -> list[int]:
        """Merge clean lines by receipt and line number; the version delivered last stays.

        Returns the buckets that were rewritten. Merging a delivery again
        changes no line, in whatever order deliveries come.
        """
        spark, staged = clean.sparkSession, f"{self.root}/merge-{uuid.uuid4().hex[:12]}"
        latest, stored = latest_line_versions(clean), self._stored(spark)
        if stored.isEmpty():
            self._write(latest, self.lines)
            return self._buckets(self._stored(spark))
        self._write(latest, f"{staged}/delivery")
        delivery = spark.read.schema(_STORED).parquet(f"{staged}/delivery")
        touched = self._buckets(delivery)
        if touched:
            self._write(upsert_lines(stored.where(F.col("bucket").isin(touched)), delivery, self.partitions(spark)), f"{staged}/merged")
            self._write(spark.read.schema(_STORED).parquet(f"{staged}/merged"), self.lines)
        return touched

    def _write(self, lines: DataFrame, path: str) -> None:
        """Write lines by bucket, in place of the buckets that they belong to."""
        writer = lines.withColumn("bucket", self.bucket()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.option("compression", "zstd").partitionBy("bucket").parquet(path)

    @staticmethod
    def _buckets(lines: DataFrame) -> list[int]:
        """The buckets with lines, at most as many as there are buckets."""
        return sorted(r[0] for r in lines.select("bucket").distinct().collect())
