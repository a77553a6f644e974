"""Keep results current while export lines arrive as a stream.

Lines land as Parquet files ``(src_file, line_no, line)`` in a folder.  Each
job reads them with Structured Streaming, parses them with the same
expressions as the batch jobs, and keeps its result in a stateful streaming
aggregation whose state and progress live in the query's checkpoint folder.
No watermark is set: a line for an old month still counts, because the
aggregation keys (months, categories, hashes) are kept for good.

The hash-keyed table needs no such state: each micro-batch is reduced to one row per
hash, and these rows are merged when the table is read.

Every micro-batch appends its changed rows to the sink under its batch id
(``sources.changes``).  A batch that is replayed after a failure counts once, so a
stop and restart neither loses nor double-counts lines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.common import checked_broadcast, wei_sum
from ledgerlens.operators.quality import latest_copy_state, merge_latest
from ledgerlens.sources.changes import append_changes, newest, read_changes
from ledgerlens.sources.exports import parse_transactions

LINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class StreamSpec:
    """Where a streaming job reads, keeps progress and writes."""

    source_dir: str
    checkpoint_dir: str
    sink_dir: str
    file_glob: str = "*.parquet"
    max_files_per_trigger: int | None = None


def read_line_stream(spark: SparkSession, spec: StreamSpec) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", spec.file_glob)
    if spec.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", spec.max_files_per_trigger)
    return reader.parquet(spec.source_dir)


def read_monthly_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current ``tx_count`` of every ``month``."""
    return newest(read_changes(spark, sink_dir), "month")


def read_scam_revenue(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current ``total_wei`` of every ``month`` and ``category``."""
    return newest(read_changes(spark, sink_dir), "month", "category")


def read_latest_copies(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per transaction hash."""
    return merge_latest(read_changes(spark, sink_dir).drop("batch"))


def _run(updates: DataFrame, spec: StreamSpec, mode: str = "update", to_rows: Callable[[DataFrame], DataFrame] = lambda batch: batch,
         available_now: bool = True):
    """Append what every micro-batch changes to the sink."""
    writer = updates.writeStream.outputMode(mode).option("checkpointLocation", spec.checkpoint_dir).foreachBatch(
        lambda batch, batch_id: append_changes(to_rows(batch), spec.sink_dir, batch_id))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monthly_count_updates(lines: DataFrame) -> DataFrame:
    """Running transaction counts per UTC month."""
    tx = parse_transactions(lines, keep=())
    return tx.where(F.col("month").isNotNull()).groupBy("month").agg(F.count(F.lit(1)).alias("tx_count"))


def scam_revenue_updates(lines: DataFrame, scams: DataFrame) -> DataFrame:
    """Running exact Wei per (month, category) paid to reported scam
    addresses; the static scam pairs are broadcast after a size check."""
    tx = parse_transactions(lines, keep=())
    keys = checked_broadcast(scams.select("address", "category").distinct())
    paid = tx.where(F.col("value").isNotNull() & F.col("month").isNotNull() & F.col("to_address").isNotNull())
    hits = paid.join(keys, paid["to_address"] == keys["address"], "inner")
    return hits.groupBy("month", "category").agg(wei_sum("value").alias("total_wei"))


def start_monthly_counts(spark: SparkSession, spec: StreamSpec, available_now: bool = True):
    updates = monthly_count_updates(read_line_stream(spark, spec))
    return _run(updates, spec, available_now=available_now)


def start_scam_revenue(spark: SparkSession, spec: StreamSpec, scams: DataFrame, available_now: bool = True):
    updates = scam_revenue_updates(read_line_stream(spark, spec), scams)
    return _run(updates, spec, available_now=available_now)


def start_dedup_ingest(spark: SparkSession, spec: StreamSpec, available_now: bool = True):
    """Per hash: the copy with the greatest (src_file, line_no) and the number
    of copies, whatever order lines arrive in."""
    return _run(parse_transactions(read_line_stream(spark, spec)), spec, "append", latest_copy_state, available_now)


def run_to_completion(query) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
