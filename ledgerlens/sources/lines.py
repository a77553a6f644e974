"""Load export line tables.

An export is handled as a table of physical lines ``(src_file, line_no,
line)``.  Line tables may already exist as Parquet, or be built from the raw
CSV files of an export folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import checked_broadcast, computed_once
from ledgerlens.session import shared_dir

LINE_COLUMNS = ("src_file", "line_no", "line")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of export lines."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_export_lines(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Lines (``src_file``, ``line``) of the raw CSV export files below ``path``.

    Files are read in splits, so one file may be of any size.  ``src_file`` is the file
    path, relative to the folder ``base`` when given; where the files lie in folders
    named ``src_file=...``, it is that name instead.
    """
    return _split_lines(spark, path, base).select("src_file", "line")


def _split_lines(spark: SparkSession, path: str, base: str | None) -> DataFrame:
    read = spark.read.option("lineSep", "\n")
    if "src_file" in read.text(path).columns:
        # Declared, as a name like 007 would be taken for a number.
        files, src = read.schema("value string, src_file string").text(path), F.col("src_file")
    else:
        files = read.option("recursiveFileLookup", True).text(path)
        src = F.col("_metadata.file_path")
        if base:
            # Paths come back as URIs (file:/..., s3a://bucket/...); drop
            # everything up to and including the base folder, taken literally.
            src = F.regexp_replace(src, r"^.*?\Q" + base.rstrip("/") + r"\E/", "")
    return files.select(src.alias("src_file"), F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("split"),
                        F.regexp_replace("value", r"\r$", "").alias("line"))


def read_export_files(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Build a line table from raw CSV export files below ``path``.

    As ``read_export_lines``, with each line's number in its file.  A split numbers its
    own lines, and the sizes of the splits before it are added.  How files are split may
    change from one read to the next, so the lines are first stored below the
    shared checkpoint folder, and sizes and lines come from that one read.  Sizes are
    counted once, however often the returned table is read.
    """
    stored = shared_dir(spark, "export_lines")
    _split_lines(spark, path, base).withColumn("row", F.monotonically_increasing_id()).write.parquet(stored)
    rows = spark.read.parquet(stored)
    sizes = rows.groupBy("file", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    upto = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, 0)
    begins = computed_once(sizes.select(
        "file", "split", (F.sum("size").over(upto) - F.col("size") - F.col("first") + 1).alias("shift")))
    return rows.join(checked_broadcast(begins), ["file", "split"]).select(
        "src_file", (F.col("row") + F.col("shift")).alias("line_no"), "line")
