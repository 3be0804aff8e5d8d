"""Values survive CSV files, exports are read by their header, and merges touch few files."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from builders import sales_rows, ts
from shelfcast.operators import cleaning
from shelfcast.plans import queries
from shelfcast.sources import csv_files, tables
from shelfcast.sources.line_table import LineTable

# Made up to be hard for CSV.
TEXTS = [
    None, "", " ", " a", "a ", '"', '""', 'a"b', ",", "\n", "\r\n", "\r", "x\r", "\\", '\\"', "\\n", "a\\", "é", "null", "NULL", "NaN",
    "#x", "\t", " ", '"a",b', "a\n", "\n\n", 'a,"b"\n', " ", "﻿", "日本", "\\\n", "Infinity", "0",
]


def test_csv_gives_back_every_value(spark, tmp_path):
    numbers = [None, float("inf"), float("-inf"), 0.1, 1e-320, -0.0, 1.7976931348623157e308]
    rows = [(t, i, numbers[i % 7], t, dt.date(2024, 2, 29) if i % 2 else None, dt.datetime(2024, 1, 2, 3, 4, 5, 678901)) for i, t in enumerate(TEXTS)]
    data = spark.createDataFrame(rows, "text string, n long, x double, again string, day date, at timestamp_ntz")
    csv_files.write_csv(data.repartition(3), str(tmp_path / "t"))
    back = csv_files.read_csv(spark, str(tmp_path / "t"), data.select("n", "text", "x", "again", "day", "at").schema)
    assert sorted(map(tuple, back.collect())) == sorted((n, t, x, a, d, at) for t, n, x, a, d, at in rows)
    with pytest.raises(ValueError, match="other"):
        csv_files.read_csv(spark, str(tmp_path / "t"), data.withColumn("other", F.lit(1)).schema)


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    def clean(*rows):
        return cleaning.clean_sales(sales_rows(spark, [("01/01/2024", "SKU1", "ST01", q, "1", None, "0", None, r, 1, ts(day)) for r, q, day in rows]))

    def files():
        return {str(p.relative_to(table.lines)): p.stat().st_mtime_ns for p in (tmp_path / "t" / "lines").rglob("*.parquet")}

    table = LineTable(str(tmp_path / "t"), buckets=16)
    assert table.read(spark).count() == 0 and table.merge(clean()) == []
    first = clean(*[(r, "1", "2024-01-01") for r in range(200)])
    assert table.merge(first) == list(range(16))
    before = files()
    second = clean((7, "5", "2024-01-03"), (7, "9", "2024-01-02"), (900, "4", "2024-01-02"))
    touched = table.merge(second)
    after = files()
    assert 1 <= len(touched) <= 2
    kept = {f for f in before if int(f.split("=")[1].split("/")[0]) not in touched}
    assert kept and all(after.get(f) == before[f] for f in kept)
    want = {r: 1.0 for r in range(200)} | {7: 5.0, 900: 4.0}
    assert {r.receipt_id: r.quantity for r in table.read(spark).collect()} == want
    table.merge(first)  # an old delivery again changes nothing
    assert {r.receipt_id: r.quantity for r in table.read(spark).collect()} == want and table.read(spark).count() == 201


def test_large_tables_are_many_csv_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_ROWS", 100)
    data = spark.range(950).coalesce(1)
    csv_files.write_csv(data, str(tmp_path / "t"))
    assert len(list((tmp_path / "t").glob("*.csv"))) == 10
    assert sorted(r.id for r in csv_files.read_csv(spark, str(tmp_path / "t"), data.schema).collect()) == list(range(950))
