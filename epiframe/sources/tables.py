"""Readers for the panel tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files). Readers apply the declared schema, so Spark
never samples the data to guess types and the scan reads only the columns a
plan uses. Instead of a folder, readers take a mapping from these table names
to catalog tables, such as one that a load or an update merge has written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from epiframe.sources.schemas import CASE_DEATH_UPDATES, CASE_DEATHS, SCHEMAS, VACCINATIONS


#: A data folder, or catalog tables by panel table name.
PanelSource = str | Mapping[str, str]


def table_path(data_dir: str, table: str) -> str:
    """Location of a table's Parquet data inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: PanelSource, table: str) -> DataFrame:
    """Read one of the panel tables under its declared schema."""
    if not isinstance(data_dir, str):
        return spark.table(data_dir[table]).select(*SCHEMAS[table].names)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_case_deaths(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return read_table(spark, data_dir, CASE_DEATHS)


def read_vaccinations(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return read_table(spark, data_dir, VACCINATIONS)


def read_case_death_updates(spark: SparkSession, data_dir: PanelSource) -> DataFrame:
    return read_table(spark, data_dir, CASE_DEATH_UPDATES)
