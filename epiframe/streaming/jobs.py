"""Streaming jobs over arriving case, vaccination and update rows.

Design:

* Running aggregates (daily global totals, peak deaths per country, the
  latest world row) are ordinary streaming ``groupBy``
  aggregations. Spark keeps their state in the checkpoint; the state is
  bounded by the calendar or the number of locations, so no watermark is
  needed and a row a year late still updates its own day. In ``complete``
  mode each micro-batch emits the whole (small) result, which
  ``foreachBatch`` writes over the result folder: replaying a batch after a
  failure writes the same rows again.
* The arrival monitor needs every location of a day, so it stores those of each
  micro-batch as files and counts again only the days that batches share.
* Running vaccination totals store each micro-batch's rows and day sums under
  folders named by its batch id, which a replay rewrites, and renew only the
  totals per location and day. The merge of updates writes new versions of only
  the months that the batch touched, and turns to them at its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from epiframe.functions import pct, to_count, to_measure
from epiframe.operators import country_rows, join_null_safe, latest_per_group, location_rows
from epiframe.operators.running import daily_running_sum
from epiframe.plans.analyses import DEFAULT_WORLD, vaccination_pairs
from epiframe.plans.quality import update_problem
from epiframe.plans.updates import KEY, winning_updates
from epiframe.sources.schemas import CASE_DEATHS_SCHEMA, SCHEMAS
from epiframe.sources.versions import VersionedParts


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` (a folder or glob) with ``table``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery, once: bool) -> None:
    if once:
        query.awaitTermination()


def _start(writer, checkpoint: str, once: bool, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _overwrite_result(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return write


def _complete_aggregate(stream_result: DataFrame, result_path: str, checkpoint: str, once: bool, name: str,
                        finish=None) -> StreamingQuery:
    writer = stream_result.writeStream.outputMode("complete")
    if finish is None:
        writer = writer.foreachBatch(_overwrite_result(result_path))
    else:
        writer = writer.foreachBatch(lambda b, i: finish(b).write.mode("overwrite").parquet(result_path))
    query = _start(writer, checkpoint, once, name)
    _run(query, once)
    return query


def ingest_case_deaths(stream: DataFrame, target_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every arriving case row, unchanged, to the Parquet table at ``target_path``.

    The file sink records each committed batch in its own log, so a restart
    neither loses nor repeats rows; late rows are appended like any other.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", target_path)
    query = _start(writer, checkpoint, once, "ingest_case_deaths")
    _run(query, once)
    return query


def global_daily_totals(stream: DataFrame, result_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep daily global new cases, new deaths and the death percentage current."""
    agg = (
        country_rows(stream)
        .groupBy("date")
        .agg(F.sum("new_cases").alias("sum_new_cases"), F.sum(to_count("new_deaths")).alias("sum_new_deaths"))
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.withColumn("global_daily_death_percentage", pct("sum_new_deaths", "sum_new_cases"))

    return _complete_aggregate(agg, result_path, checkpoint, once, "global_daily_totals", finish)


def country_death_ranking(stream: DataFrame, result_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep each country's peak numeric death count current."""
    agg = country_rows(stream).groupBy("location").agg(F.max(to_count("total_deaths")).alias("total_death_count"))
    return _complete_aggregate(agg, result_path, checkpoint, once, "country_death_ranking")


def latest_world_fatality(
    stream: DataFrame, result_path: str, checkpoint: str, once: bool = True, world: str = DEFAULT_WORLD
) -> StreamingQuery:
    """Keep the latest world row current; a late row wins only if it is later (or ties higher)."""
    rows = location_rows(stream, world).filter(F.col("date").isNotNull())
    best = rows.agg(
        F.max(
            F.struct(
                F.col("date").alias("date"),
                F.col("total_cases").alias("total_cases"),
                to_measure("total_deaths").alias("deaths"),
                F.col("total_deaths").alias("total_deaths"),
                F.col("location").alias("location"),
            )
        ).alias("b")
    )

    def finish(b: DataFrame) -> DataFrame:
        return b.filter(F.col("b").isNotNull()).select(
            "b.location", "b.date", "b.total_deaths", "b.total_cases",
            pct("b.deaths", "b.total_cases").alias("global_death_percentage"),
        )

    return _complete_aggregate(best, result_path, checkpoint, once, "latest_world_fatality", finish)


def arrival_monitor(stream: DataFrame, result_path: str, checkpoint: str, once: bool = True, late_days: int = 7) -> StreamingQuery:
    """Rows, late rows and distinct locations per arrival day.

    Each batch stores its own locations per arrival day, and its totals per day,
    under ``arrivals`` of the checkpoint folder, which a replay rewrites. Days
    of one batch keep that batch's totals; only for days that several batches
    share are the stored locations counted again, which keeps the count exact.
    """
    spark = stream.sparkSession
    day = F.to_date("loaded_at")
    late = F.col("date").isNotNull() & (F.datediff(day, F.col("date")) > late_days)
    arrivals = stream.select(day.alias("arrival_day"), "location", late.alias("late"))

    def process(batch: DataFrame, batch_id: int) -> None:
        seen, days = (f"{checkpoint}/arrivals/{part}" for part in ("locations", "days"))
        located = batch.groupBy("arrival_day", "location").agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"))
        located.write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
        spark.read.parquet(f"{seen}/batch_id={batch_id}").groupBy("arrival_day").agg(
            F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"), F.count("location").alias("locations")
        ).write.mode("overwrite").parquet(f"{days}/batch_id={batch_id}")
        totals = spark.read.parquet(days).groupBy("arrival_day").agg(
            F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"),
            F.max("locations").alias("most"), F.count(F.lit(1)).alias("batches"),
        )
        shared = totals.filter("batches > 1").select("arrival_day")
        recounted = join_null_safe(spark.read.parquet(seen), shared, ["arrival_day"], how="left_semi").groupBy("arrival_day").agg(
            F.count_distinct("location").alias("recounted")
        )
        join_null_safe(totals, recounted, ["arrival_day"], how="left").select(
            "arrival_day", "rows", "late_rows", F.coalesce("recounted", "most").alias("locations")
        ).write.mode("overwrite").parquet(result_path)

    query = _start(arrivals.writeStream.foreachBatch(process), checkpoint, once, "arrival_monitor")
    _run(query, once)
    return query


def _running_doses(day_doses: DataFrame) -> DataFrame:
    """The running total per location and day from the day sums of all batches.

    A location has at most one row per day and batch, so its rows are moved
    together once, for both the sums per day and the running total.
    """
    days = day_doses.repartition("location").groupBy("location", "date").agg(F.sum("doses").alias("doses"))
    return daily_running_sum(days, ["location"], "date", "doses", "rolling_total_vaccinations").drop("doses")


def cumulative_vaccinations(
    stream: DataFrame, deaths: DataFrame, result_path: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Maintain running vaccination totals per country as vaccination rows arrive.

    A batch's rows are paired with the case rows of its dates once and stored
    under ``pairs/batch_id=<id>`` of the result folder, and their doses per
    location and day under ``day_doses/batch_id=<id>``. Only the running
    ``totals`` per location and day are computed anew, from the day sums of all
    batches, so a late row updates its own and all later dates without reading
    earlier rows again. ``read_cumulative_vaccinations`` puts both together.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        pairs, doses = (f"{result_path}/{part}/batch_id={batch_id}" for part in ("pairs", "day_doses"))
        dates = [r[0] for r in batch.select("date").filter(F.col("date").isNotNull()).distinct().collect()]
        vaccination_pairs(deaths.filter(F.col("date").isin(dates)), batch).write.mode("overwrite").parquet(pairs)
        daily = spark.read.parquet(pairs).groupBy("location", "date").agg(F.sum(to_count("new_vaccinations")).alias("doses"))
        daily.write.mode("overwrite").parquet(doses)
        _running_doses(spark.read.parquet(f"{result_path}/day_doses")).write.mode("overwrite").parquet(f"{result_path}/totals")

    query = _start(stream.writeStream.foreachBatch(process), checkpoint, once, "cumulative_vaccinations")
    _run(query, once)
    return query


def read_cumulative_vaccinations(spark: SparkSession, result_path: str) -> DataFrame:
    """The rows that ``cumulative_vaccinations`` has stored so far, each with its running total."""
    totals = spark.read.parquet(f"{result_path}/totals")
    return spark.read.parquet(f"{result_path}/pairs").join(totals, on=["location", "date"], how="inner").select(
        "continent", "location", "date", "population", "new_vaccinations", "rolling_total_vaccinations"
    )


def case_death_updates(
    stream: DataFrame,
    deaths: DataFrame,
    result_path: str,
    quarantine_path: str,
    checkpoint: str,
    once: bool = True,
    buckets: int = 4,
) -> StreamingQuery:
    """Merge arriving updates into the case table, newest delivery per key winning.

    The case rows are stored in parts by month and, within a month, in
    ``buckets`` by series, with the ``update_id`` of applied updates (NULL for
    original rows). Each batch: bad rows go to ``quarantine_path/batch_id=<id>``;
    for the parts that the good rows touch, the batch's winners are compared
    with earlier winners of the same key (newest ``loaded_at``, then
    ``update_id``, wins, whatever the arrival order), and a new version of
    those parts is written beside the old one. A stop at any moment therefore
    loses nothing, and a batch run again gives the same parts.
    ``read_updated_case_deaths`` reads the result.
    """
    spark = stream.sparkSession
    names = CASE_DEATHS_SCHEMA.names
    stored = _updated_parts(spark, result_path)
    month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated"))
    bucket = F.pmod(F.xxhash64("location", "subregion"), F.lit(buckets)).cast("int")

    def in_parts(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"month": month, "bucket": bucket})

    def process(batch: DataFrame, batch_id: int) -> None:
        problem = update_problem(batch)
        batch.filter(problem.isNotNull()).select("update_id", problem.alias("reason")).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}"
        )
        winners = winning_updates(batch, keep_update_id=True)
        current = stored.read(batch_id, in_parts(winners).select("month", "bucket").distinct())
        candidates = current.filter(F.col("update_id").isNotNull()).select(*names, "update_id").unionByName(winners)
        carried = [c for c in [*names, "update_id"] if c not in KEY]
        newest = latest_per_group(candidates, KEY, [F.col("loaded_at"), F.col("update_id")], carried)
        originals = current.filter(F.col("update_id").isNull())
        kept = join_null_safe(originals, newest.select(*KEY), KEY, how="left_anti")
        stored.replace(in_parts(kept.select(*names, "update_id").unionByName(newest.select(*names, "update_id"))), batch_id)

    if not stored.exists():
        stored.replace(in_parts(deaths.select(*names, F.lit(None).cast("bigint").alias("update_id"))))
    query = _start(stream.writeStream.foreachBatch(process), checkpoint, once, "case_death_updates")
    _run(query, once)
    return query


def _updated_parts(spark: SparkSession, path: str) -> VersionedParts:
    schema = StructType([*CASE_DEATHS_SCHEMA]).add("update_id", "long").add("month", "string").add("bucket", "integer")
    return VersionedParts(spark, path, schema, ["month", "bucket"])


def read_updated_case_deaths(spark: SparkSession, result_path: str) -> DataFrame:
    """The case table as the last finished batch of ``case_death_updates`` left it."""
    return _updated_parts(spark, result_path).read().select(*CASE_DEATHS_SCHEMA.names)
