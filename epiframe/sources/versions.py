"""Tables stored in parts whose changes take effect all at once.

A change writes new versions of the parts it touches beside the old ones, then
a list of every part's version. Readers follow the last complete list, so a
change stopped half-way has no effect, and untouched parts keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.sources.catalog import path_exists

FIRST = -1


class VersionedParts:
    """A table under ``path``, in parts named by the ``parts`` columns of ``schema``.

    Changes are numbered upwards from 0; a change run again under its number
    starts from the same rows. Parts may not hold NULL in a ``parts`` column.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, parts: list[str]):
        self._spark, self._path, self._schema, self._parts = spark, path.rstrip("/"), schema, parts

    def exists(self) -> bool:
        """Whether the first rows are complete."""
        return path_exists(self._spark, f"{self._path}/current/change={FIRST}/_SUCCESS")

    def _versions(self, before: int | None) -> DataFrame:
        """Each part's version in the last complete list, or the last one ``before`` a change."""
        columns = [self._schema[c] for c in self._parts]
        schema = T.StructType([*columns, T.StructField("version", T.LongType()), T.StructField("change", T.LongType())])
        lists = self._spark.read.schema(schema).parquet(f"{self._path}/current")
        if before is not None:
            lists = lists.filter(F.col("change") < before)
        last = lists.agg(F.max("change")).first()[0]
        return lists.filter(F.col("change") == last).drop("change")

    def read(self, before: int | None = None, touched: DataFrame | None = None) -> DataFrame:
        """The current rows, or those ``before`` a change, of all parts or the ``touched`` ones.

        Part lists are as short as the calendar times the parts of a month, so Spark
        broadcasts them and opens the files of the parts asked for only.
        """
        versions = self._versions(before)
        if touched is not None:
            versions = versions.join(touched, self._parts, "left_semi")
        schema = T.StructType([*self._schema, T.StructField("version", T.LongType())])
        rows = self._spark.read.schema(schema).parquet(f"{self._path}/rows")
        return rows.join(versions, [*self._parts, "version"], "left_semi").drop("version")

    def replace(self, rows: DataFrame, change: int = FIRST) -> None:
        """Store ``rows`` as the new versions of their parts; other parts stay as they are.

        Rows are gathered by part first, so that a part is not split into a file for every task.
        """
        target = f"{self._path}/rows/version={change}"
        rows.repartition(*self._parts).write.mode("overwrite").partitionBy(*self._parts).parquet(target)
        written = self._spark.read.schema(self._schema).parquet(target).select(*self._parts).distinct()
        versions = written.withColumn("version", F.lit(change).cast("bigint"))
        if change != FIRST:
            versions = versions.unionByName(self._versions(change).join(written, self._parts, "left_anti"))
        # A list of one file appears whole or not at all.
        versions.coalesce(1).write.mode("overwrite").parquet(f"{self._path}/current/change={change}")
