"""Read the project's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` read with the declared schema of ``name``.

    The declared schema keeps column types stable and lets Catalyst prune
    columns and push filters into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_pages")


def fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_requests")


def provider_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_pages")


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coverage")


def hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hubs")


def airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_dim")


def airport_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airport_catalogue")
