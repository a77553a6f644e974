"""Keyed tables kept as the changes made to them.

Every batch of changed rows is a plain Parquet folder of its own, and a table
is what a grouping by key makes of all of them, so a small batch writes only its own rows
and nothing is ever rewritten.  Spark marks a folder when all its files are there; what
a writer left half done isn't read.  Batches are numbered: one that is written again,
as when a stream replays its last batch after a failure, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import complete_runs, new_run


def batches(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every completely written batch below ``path``, by its number."""
    found: dict[int, str] = {}
    for folder in sorted(complete_runs(spark, f"{path.rstrip('/')}/batch=*")):
        found.setdefault(int(folder.rsplit("/batch=", 1)[1].split("/")[0]), folder)
    return found


def append_changes(changes: DataFrame, path: str, batch: int) -> None:
    """Write ``changes`` as batch number ``batch``, unless it is there."""
    if batch not in batches(changes.sparkSession, path):
        changes.write.parquet(new_run(f"{path.rstrip('/')}/batch={batch}"))


def read_changes(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """Rows of all batches, or those numbered below a bound, with their ``batch``; None without any."""
    folders = [folder for number, folder in batches(spark, path).items() if below is None or number < below]
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders).withColumn("batch", F.col("batch").cast("long")).drop("run")


def newest(changes: DataFrame, *keys: str) -> DataFrame:
    """For each key the row of the last batch that has it."""
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(*keys, "last.*")
