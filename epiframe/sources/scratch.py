"""Tables that a job writes once and reads again in its later steps.

Writing a step's rows cuts the lineage, so a lost executor costs a re-read and
not a recomputation. The folder must be one that the driver and every executor
share: the session's ``spark.checkpoint.dir``, else the folder set with
``setCheckpointDir``, else the warehouse folder. On a cluster one of them must be set.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_folder(spark: SparkSession) -> str:
    """The session's warehouse folder; on a cluster it must have been chosen, as the default lies on one machine."""
    context = spark.sparkContext
    if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
        raise RuntimeError("set spark.sql.warehouse.dir (and spark.checkpoint.dir) to folders that all machines share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for intermediate data."""
    chosen = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return chosen.rstrip("/") if chosen else f"{warehouse_folder(spark)}/_scratch"


class ScratchTables:
    """Parquet tables of one run, under a folder that this run makes and no other uses."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as ``name`` and return the stored rows."""
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run saved and no later step reads."""
        for name in names:
            if name not in self._made:
                raise KeyError(f"{name} was not saved by this run")
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
            self._made.remove(name)
