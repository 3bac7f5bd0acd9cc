"""Loading the panel files into catalog tables under declared schemas.

A load checks the files before writing anything: every required column must
be present with its declared type. Count text that is not a whole number is
reported (not dropped) in a side table, so analyses that convert counts can
be guarded before they run.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiframe.sources.schemas import COUNT_COLUMNS, REQUIRED_COLUMNS, SCHEMAS
from epiframe.sources.tables import table_path
from epiframe.sources.writers import write_table


class SchemaMismatch(ValueError):
    """Input files lack a required column or hold one under another type."""


def check_files(spark: SparkSession, path: str, table: str) -> None:
    """Compare every file's schema with the declared one for the required columns.

    ``mergeSchema`` makes Spark read all footers in a distributed job, which
    shows wrong types and columns that no file has. A column that only some
    files lack reads as NULL there, so each file with values in all required
    columns is complete; only the others' footers are looked at one by one.
    """
    merged = spark.read.option("mergeSchema", "true").parquet(path)
    _check_schema(merged.schema, path, table)
    values = [F.count(c).alias(c) for c in REQUIRED_COLUMNS[table]]
    per_file = merged.groupBy(F.col("_metadata.file_path").alias("file")).agg(*values)
    doubtful = per_file.filter(F.least(*REQUIRED_COLUMNS[table]) == 0).select("file")
    for row in doubtful.toLocalIterator():
        _check_schema(spark.read.parquet(unquote(row["file"])).schema, row["file"], table)


def _check_schema(found: StructType, path: str, table: str) -> None:
    actual = {f.name: f.dataType for f in found.fields}
    declared = {f.name: f.dataType for f in SCHEMAS[table].fields}
    problems = []
    for name in REQUIRED_COLUMNS[table]:
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != declared[name]:
            problems.append(f"column {name} is {actual[name].simpleString()}, expected {declared[name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table} files at {path}: " + "; ".join(problems))


def load_table(spark: SparkSession, data_dir: str, table: str, name: str | None = None) -> DataFrame:
    """Check, then write ``table``'s files as catalog table ``name`` (default: ``<table>_loaded``).

    Also writes ``<name>_count_text_report`` with one row per bad count
    value. Rerunning replaces both. Returns the loaded table.
    """
    from epiframe.plans.quality import bad_count_text

    name = name or f"{table}_loaded"
    path = table_path(data_dir, table)
    check_files(spark, path, table)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    write_table(bad_count_text(df, table, COUNT_COLUMNS[table]), f"{name}_count_text_report")
    return write_table(df, name)
