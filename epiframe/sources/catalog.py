"""Session tables, catalog tables and views.

* ``snapshot_table`` stores a query's rows once, as a session table that does
  not change when its inputs later gain rows. The rows are written with a
  reliable ``checkpoint`` into the shared folder named by
  ``spark.checkpoint.dir``, so the snapshot survives the loss of executors.
* ``drop_snapshot`` removes a session table; a missing one is no error.
* ``register_files`` names Parquet files as an external catalog table without
  copying them, so views can read them.
* ``publish_view`` stores a named query in the catalog. A view is live: each
  read runs its query again over the current base table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.sources.schemas import SCHEMAS
from epiframe.sources.scratch import shared_folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is set.

    The folder is the one ``spark.checkpoint.dir`` names, else one in the warehouse folder;
    on a cluster both must be shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    sc.setCheckpointDir(shared_folder(spark))
    return sc.getCheckpointDir()


def drop_snapshot(spark: SparkSession, name: str) -> bool:
    """Drop the session table ``name``; returns False if there was none."""
    return spark.catalog.dropTempView(name)


def snapshot_table(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` now, store its rows and register them as session table ``name``.

    An earlier session table of that name is replaced. Later changes to the
    inputs do not reach the stored rows (a cache would not give that).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    drop_snapshot(spark, name)
    frozen = df.checkpoint(eager=True)
    frozen.createOrReplaceTempView(name)
    return spark.table(name)


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r["col_name"]: r["data_type"] for r in rows}


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and full folder, so that two spellings of one place compare equal."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def register_files(spark: SparkSession, name: str, path: str, table: str | None = None) -> str:
    """Name the Parquet data at ``path`` as external catalog table ``name``.

    The files are not copied. An existing external table of that name is
    re-pointed; a managed table of that name is left alone and an error is
    raised, since dropping it would delete its data. ``table`` selects a
    declared schema (``case_deaths`` ...); otherwise the files' own is used.
    """
    if spark.catalog.tableExists(name):
        info = _describe_table(spark, name)
        kind = (info.get("Type") or "").strip().upper()
        location = (info.get("Location") or "").strip()
        if kind != "EXTERNAL":
            raise RuntimeError(f"table {name} exists and is not an external table; refusing to replace it")
        if qualified_path(spark, location) == qualified_path(spark, path):
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {name}")
    schema = SCHEMAS.get(table) if table else None
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    return name


def publish_view(spark: SparkSession, name: str, query_sql: str) -> DataFrame:
    """Create or replace the catalog view ``name`` over ``query_sql`` and read it back."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query_sql}")
    return spark.table(name)
