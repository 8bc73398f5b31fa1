"""Structured Streaming jobs: anonymize rows as they arrive.

The column plan and the name dictionary are fixed before a stream starts;
fakes are a pure function of the secret, so streamed output equals batch
output. Every micro-batch is written with ``foreachBatch`` to its own folder
``<target>/epoch=<n>`` in overwrite mode: a batch replayed after a failure
rewrites the same folder, so a restart from the checkpoint neither loses nor
repeats rows.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.operators.reports import pii_flags
from veilkit.operators.scrub import with_known_name_hits
from veilkit.plans.anonymize import Anonymizer
from veilkit.plans.upsert import MergedTable
from veilkit.sources.parquet import discover_dataset, is_file, path_exists


def stream_of(spark: SparkSession, location: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a table folder, or over a single-file table by name filter."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    loc = location.rstrip("/")
    if is_file(spark, loc):  # a folder of part files can have a name like a file's
        parent, name = loc.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(loc)


def epoch_writer(target: str, transform: Callable[[DataFrame], DataFrame]):
    """A foreachBatch function writing each transformed batch to its own epoch folder."""
    def write(batch: DataFrame, epoch_id: int):
        transform(batch).write.mode("overwrite").parquet(f"{target.rstrip('/')}/epoch={epoch_id:06d}")
    return write


def run_available(stream: DataFrame, process, checkpoint: str, output_mode: str = "append"):
    """Process everything available now, then stop (resumes from ``checkpoint`` next time)."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(process).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_epochs(spark: SparkSession, target: str, schema) -> DataFrame:
    """All epoch folders of a target as one table, without the epoch column."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", target).parquet(target)
    return df.select(*[f.name for f in schema.fields])


# -- jobs ------------------------------------------------------------------------------

def scrub_descriptions_stream(spark: SparkSession, a: Anonymizer, source: str, target: str, checkpoint: str):
    """Scrub ticket descriptions as rows arrive."""
    schema = a.tables["support_tickets"].schema
    names = a.known_names()

    def scrub(batch):
        batch = with_known_name_hits(batch, ["description"], names)
        return batch.select("id", "updated_at", a.scrubber.scrub(F.col("description"), F.col("_hits")).alias("description"))

    run_available(stream_of(spark, source, schema), epoch_writer(target, scrub), checkpoint)
    return read_epochs(spark, target, a.tables["support_tickets"].select("id", "updated_at", "description").schema)


def anonymize_stream(spark: SparkSession, a: Anonymizer, table: str, source: str, target: str, checkpoint: str):
    """Rewrite a table's rows as they arrive, with the anonymizer's fixed plan."""
    schema = a.tables[table].schema
    a.plan()
    a.known_names()

    run_available(stream_of(spark, source, schema), epoch_writer(target, lambda b: a.rewrite(table, df=b)), checkpoint)
    return read_epochs(spark, target, schema)


def current_tickets_stream(spark: SparkSession, a: Anonymizer, source: str, target: str, checkpoint: str,
                           key: str = "id", version: str = "updated_at"):
    """Keep an anonymized current-state table: per key, the newest version seen so far."""
    from veilkit.plans.jobs import current_tickets
    table = MergedTable(spark, target)
    schema = a.tables["support_tickets"].schema
    a.plan()
    a.known_names()

    def merge(batch: DataFrame, _epoch_id: int):
        current, _bad = current_tickets(batch)
        table.merge_latest(a.rewrite("support_tickets", df=current), key, version)

    run_available(stream_of(spark, source, schema), merge, checkpoint)
    return table.read()


def daily_mentions_stream(spark: SparkSession, a: Anonymizer, source: str, target: str, checkpoint: str):
    """Per creation day, tickets and tickets whose description mentions an email, phone or name run.

    The stream keeps one state row per (day, ticket) with its flags and emits
    updated rows; the day counts are an aggregate over the latest flags.
    """
    schema = a.tables["support_tickets"].schema
    flags = pii_flags(F.col("description"), a.rules)
    per_ticket = (stream_of(spark, source, schema)
                  .where(F.col("id").isNotNull() & F.col("created_at").isNotNull())
                  .select(F.to_date("created_at").alias("day"), "id",
                          *[F.coalesce(f, F.lit(False)).cast("int").alias(k) for k, f in flags.items()])
                  .groupBy("day", "id").agg(*[F.max(k).alias(k) for k in flags]))
    run_available(per_ticket, epoch_writer(target, lambda b: b), checkpoint, output_mode="update")
    state = read_epochs(spark, target, per_ticket.schema)
    latest = state.groupBy("day", "id").agg(*[F.max(k).alias(k) for k in flags])
    return latest.groupBy("day").agg(
        F.count(F.lit(1)).alias("tickets"), *[F.sum(k).cast("bigint").alias(k) for k in flags])


def table_location(spark: SparkSession, root: str, table: str) -> str:
    return discover_dataset(spark, root)[table]
