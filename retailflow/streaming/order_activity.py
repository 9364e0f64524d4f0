"""A stream that keeps hourly counts of order events current.

Counts live in the stream's own state, one row per hour, type and status, so
each micro-batch reads only the events that are new.  No hour is ever closed:
an event counts in its own hour however late it arrives.  The checkpoint
stores counts and offsets together, so a restart neither skips an event nor
counts one twice.

Each micro-batch writes the counts it changed to a folder of its own; a retried
batch overwrites that folder.  The newest count of a group is the current one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.operators import staging
from retailflow.sources import schemas

GROUP = ("hour_start", "event_type", "event_status")
STORED_SCHEMA = "hour_start timestamp_ntz, event_type string, event_status string, event_count long, batch long"


def hourly_activity(raw_events: DataFrame) -> DataFrame:
    """Staged events per full hour, type and status; the rows may come from a table or a stream."""
    at = F.col("event_timestamp")
    # Subtracting keeps the written clock time; truncating would pass through the session's time zone.
    hour = at - F.make_dt_interval(mins=F.minute(at), secs=F.date_part(F.lit("SECOND"), at))
    return (staging.stage_events(raw_events).withColumn("hour_start", hour)
            .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("event_count")))


def start(spark: SparkSession, events_path: str, table: str, checkpoint: str, available_now: bool = True,
          interval: str = "5 minutes", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the events of files arriving under ``events_path``: all that are there and stop, or every ``interval``."""
    reader = spark.readStream.schema(schemas.RAW["raw_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    folder, name = posixpath.split(events_path)
    files = f"{folder}/{{{name}}}"  # written as a pattern, the path may also name a single file
    writer = (hourly_activity(reader.parquet(files)).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(store))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_activity(spark: SparkSession, table: str) -> DataFrame:
    """The newest stored count of every hour, type and status."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(table)
    return stored.groupBy(*GROUP).agg(F.max_by("event_count", "batch").alias("event_count"))
