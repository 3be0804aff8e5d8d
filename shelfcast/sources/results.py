"""Saved results of a planning run, for readers that have no access to its sources.

Risk, forecast and backtest are CSV files with a header, which spreadsheets
open as well; the panel, which is far larger, is a Parquet table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import schemas
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.sinks import write_table


@dataclass
class Results:
    risk: DataFrame
    forecast: DataFrame
    backtest: DataFrame
    panel: DataFrame


def save_results(results: Results, folder: str) -> None:
    write_table(results.risk, f"{folder}/risk", "csv")
    write_table(results.forecast, f"{folder}/forecast", "csv")
    write_table(results.backtest, f"{folder}/backtest", "csv")
    write_table(results.panel, f"{folder}/panel")


def load_results(spark: SparkSession, folder: str) -> Results:
    """All results with their declared types, every value as it was saved."""
    return Results(
        read_csv(spark, f"{folder}/risk", schemas.RISK),
        read_csv(spark, f"{folder}/forecast", schemas.FORECAST),
        read_csv(spark, f"{folder}/backtest", schemas.BASELINE_BACKTEST),
        spark.read.parquet(f"{folder}/panel"),
    )
