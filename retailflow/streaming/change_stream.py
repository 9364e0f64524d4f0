"""One streaming query for all four change feeds.

Change files land as Parquet under ``<landing>/<feed>/``.  The four file
sources are read as one stream of tagged rows (feed name plus the row as
JSON), so a micro-batch applies orders before shipments and refreshes the
curated tables in the same ordered step.  Offsets live in the checkpoint, so a
restart resumes after the last committed batch without re-applying or
skipping files, and a trigger with no new file runs no batch.

Each batch reads the snapshot written by the previous batch and writes its
own snapshot under ``<state>/batch=<id>``.  A retried batch reads the same
input and overwrites the same folder, so it gives the same tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.plans.incremental import Snapshot, apply_changes_to_snapshot
from retailflow.sources import schemas
from retailflow.sources.tables import is_missing

INITIAL = "initial"


def snapshot_root(state_root: str, batch_id: int | str) -> str:
    return f"{state_root}/{INITIAL}" if batch_id == INITIAL else f"{state_root}/batch={batch_id}"


def tagged_changes(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The four feeds as one stream of (feed, cdc_seq, payload JSON)."""
    streams = []
    for feed, schema in schemas.CHANGE.items():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(f"{landing_root}/{feed}")
        streams.append(rows.select(F.lit(feed).alias("feed"), F.col("cdc_seq"),
                                   F.to_json(F.struct(*[F.col(f.name) for f in schema.fields])).alias("payload")))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def split_feeds(batch: DataFrame) -> dict[str, DataFrame]:
    """Back from tagged rows to one typed DataFrame per feed."""
    return {feed: batch.where(F.col("feed") == feed)
            .select(F.from_json("payload", schema).alias("r")).select("r.*")
            for feed, schema in schemas.CHANGE.items()}


def _committed(spark: SparkSession, state_root: str, batch_id: int) -> bool:
    try:
        marks = spark.read.schema("batch_id long").parquet(f"{state_root}/_commits/*")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return False
    return marks.where(F.col("batch_id") == batch_id).limit(1).count() == 1


def apply_batch(spark: SparkSession, state_root: str, batch: DataFrame, batch_id: int) -> None:
    """foreachBatch body: previous snapshot + this batch's changes -> next snapshot."""
    prev_id = INITIAL if batch_id == 0 else batch_id - 1
    if prev_id != INITIAL and not _committed(spark, state_root, prev_id):
        raise RuntimeError(f"snapshot of batch {prev_id} is missing under {state_root}")
    batch = batch.persist()
    try:
        prev = Snapshot(spark, snapshot_root(state_root, prev_id))
        apply_changes_to_snapshot(spark, prev, split_feeds(batch), snapshot_root(state_root, batch_id))
    finally:
        batch.unpersist()
    mark = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
    mark.write.mode("overwrite").parquet(f"{state_root}/_commits/{batch_id}")


def start(spark: SparkSession, landing_root: str, state_root: str, checkpoint: str,
          available_now: bool = True, interval: str = "5 minutes",
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the change stream: all files now and stop, or every ``interval``."""
    stream = tagged_changes(spark, landing_root, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: apply_batch(spark, state_root, df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_snapshot(spark: SparkSession, state_root: str) -> Snapshot:
    """The snapshot of the last committed batch (the initial one before any batch)."""
    try:
        top = spark.read.schema("batch_id long").parquet(f"{state_root}/_commits/*").agg(F.max("batch_id")).first()[0]
    except AnalysisException as error:
        if not is_missing(error):
            raise
        top = None
    return Snapshot(spark, snapshot_root(state_root, INITIAL if top is None else top))
