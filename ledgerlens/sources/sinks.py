"""Write results and read them back.

Results are written by the executors; nothing passes through the Spark driver.
Every run writes a new folder below the output path and readers take the newest
complete one, so a rerun replaces the result without removing any file: a
mistyped output path costs nothing, and readers of the old result can finish.
Reloading always uses a declared schema so types do not depend on inference.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def new_run(path: str) -> str:
    """A new folder below ``path`` for what one run writes."""
    return f"{path.rstrip('/')}/run={time.time_ns()}"


def complete_runs(spark: SparkSession, path: str) -> list[str]:
    """The completely written runs below ``path``, which may be a pattern."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/run=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return [status.getPath().getParent().toString() for status in found or ()]


def latest_run(spark: SparkSession, path: str) -> str:
    """The newest completely written run below ``path``, or ``path`` itself if it has none."""
    return max(complete_runs(spark, path), default=path)


def write_result(df: DataFrame, path: str, fmt: str = "json", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` in ``fmt`` (json, parquet or csv) as the newest run below
    ``path``, and return its folder."""
    writer = df.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = new_run(path)
    writer.save(folder)
    return folder


def reload_result(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "json") -> DataFrame:
    """Read what ``write_result`` last wrote to ``path``, with a declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(latest_run(spark, path))


def show_preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows for a quick look at a result."""
    df.show(n, truncate=False)
