"""Number the rows of a large table without putting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import checked_broadcast
from ledgerlens.session import ensure_checkpoint_dir


def numbered(frame: DataFrame, order: list[Column], within: str | None = None) -> DataFrame:
    """Add ``position``, each row's place from 0, and ``total``, the number of rows,
    in its group.

    Rows are sorted over the whole cluster.  Each partition numbers its own,
    and the sizes of the partitions before it, one small row for each of them
    and group, are added.  ``order`` holds sort orders such as
    ``F.asc_nulls_first("id")``.  Null is a group like any other.  Rows equal in ``order`` are
    spread at will.  The result is stored below the shared checkpoint folder.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    group = F.col(f"`{within}`") if within else F.lit(0)
    rows = frame.withColumns({"numbering group": group, "numbering place": F.monotonically_increasing_id()})
    by = [F.asc_nulls_first("numbering group"), *order, F.asc("numbering place")]
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("numbering place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftrightunsigned("numbering place", 33)
    sizes = rows.groupBy(F.col("numbering group").alias("numbered group"), part.alias("numbered part")).agg(
        F.min("numbering place").alias("numbered first"), F.count(F.lit(1)).alias("numbered size"))
    whole = Window.partitionBy("numbered group")
    upto = whole.orderBy("numbered part").rowsBetween(Window.unboundedPreceding, 0)
    begins = sizes.select("numbered group", "numbered part", (F.sum("numbered size").over(upto) - F.col("numbered size") - F.col("numbered first")).alias("numbered shift"),
                          F.sum("numbered size").over(whole).alias("total"))
    same = F.col("numbering group").eqNullSafe(F.col("numbered group")) & (part == F.col("numbered part"))
    return rows.join(checked_broadcast(begins), same).select(
        *[F.col(f"`{c}`") for c in frame.columns], (F.col("numbering place") + F.col("numbered shift")).alias("position"), "total")
