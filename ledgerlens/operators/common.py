"""Small building blocks shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import WEI_TYPE
from ledgerlens.session import ensure_checkpoint_dir

# Dimensions within both limits may be broadcast to every executor.  The
# scam registry is a fixed snapshot of a few thousand entries; the check
# keeps an unexpectedly large one on the shuffle path instead.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024

# Bytes counted per value on top of its contents (row and field overhead).
_VALUE_OVERHEAD = 16


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    """Upper estimate of the bytes a value takes, with all that is nested in it."""
    own = F.lit(_VALUE_OVERHEAD).cast("long")
    if isinstance(kind, T.ArrayType):
        if _has_fixed_size(kind.elementType):
            inner = F.size(value).cast("long") * _VALUE_OVERHEAD
        else:
            inner = F.aggregate(value, F.lit(0).cast("long"), lambda total, item: total + _value_bytes(item, kind.elementType))
    elif isinstance(kind, T.MapType):
        inner = (_value_bytes(F.map_keys(value), T.ArrayType(kind.keyType))
                 + _value_bytes(F.map_values(value), T.ArrayType(kind.valueType)))
    elif isinstance(kind, T.StructType):
        inner = F.lit(0).cast("long")
        for field in kind.fields:
            inner = inner + _value_bytes(value.getField(field.name), field.dataType)
    elif _has_fixed_size(kind):
        return own
    else:
        inner = F.octet_length(value.cast("string") if not isinstance(kind, T.BinaryType) else value).cast("long")
    return own + F.greatest(F.coalesce(inner, F.lit(0)), F.lit(0))


def _has_fixed_size(kind: T.DataType) -> bool:
    return isinstance(kind, T.NumericType | T.BooleanType | T.DateType | T.TimestampType | T.TimestampNTZType | T.NullType)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and an upper estimate of its bytes once collected (the contents of
    strings, binaries and nested values, plus a fixed overhead per value), from one aggregation."""
    row_bytes = F.lit(_VALUE_OVERHEAD).cast("long")
    for field in df.schema.fields:
        row_bytes = row_bytes + _value_bytes(F.col(f"`{field.name}`"), field.dataType)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("bytes")).collect()[0]
    return row["n"], row["bytes"] or 0


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast only after measuring it.

    One job over the (small) dimension counts its rows and bytes, those of
    nested columns included.  Beyond either limit the
    frame is returned unchanged and Spark plans an ordinary shuffle join,
    which adaptive execution may still demote to a broadcast at run time.
    """
    rows, size = measured_size(small)
    return F.broadcast(small) if rows <= max_rows and size <= max_bytes else small


def computed_once(df: DataFrame) -> DataFrame:
    """Work out a reduced table now, for plans that read it more than once.

    It is kept below the shared checkpoint folder, so losing an executor
    doesn't lose it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def latest_records(records: DataFrame, key: str, *columns: str) -> DataFrame:
    """``columns`` of one record per non-null ``key``: the one with the greatest src_file, then line_no."""
    last = F.max(F.struct("src_file", "line_no", *columns)).alias("last")
    return records.where(F.col(key).isNotNull()).groupBy(key).agg(last).select(key, *[F.col(f"last.{c}") for c in columns])


# Parts into which the transfers of one sender are dealt.
SENDER_PARTS = 8


def partitioned_by_sender(transfers: DataFrame, sender: str, recipient: str) -> DataFrame:
    """Work out a table of transfers now, dealt by sender, for joins with many sets of senders in turn.

    Joins with ``every_part`` of a set of senders on ``sender`` and ``part`` then leave the
    transfers where they are.  A busy sender's transfers are spread over several partitions by recipient.
    """
    dealt = transfers.withColumn("part", F.pmod(F.xxhash64(recipient), F.lit(SENDER_PARTS)).cast("int"))
    return stored_by(dealt, sender, "part")


def stored_by(df: DataFrame, *keys: str) -> DataFrame:
    """Work out a table now, partitioned and sorted by ``keys``, so that joins on exactly these leave it where it is.

    The plan isn't adaptive: store what comes of a skewed join with ``computed_once`` first.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # An adaptive plan doesn't tell later ones how its result is partitioned.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(partitions, *keys).sortWithinPartitions(*keys).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def every_part(senders: DataFrame) -> DataFrame:
    """Each row once for every ``part`` of ``partitioned_by_sender``."""
    return senders.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SENDER_PARTS - 1))))


def wei_sum(c: Column | str) -> Column:
    """Exact decimal(38,0) sum; null instead of a failed job on overflow."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_sum(col.cast(WEI_TYPE)).cast(WEI_TYPE)


def mean_of(c: Column | str) -> Column:
    """Exact sum divided by the number of non-null values, as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_sum(col.cast(WEI_TYPE)).cast("double") / F.count(col)


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition heap
    followed by one merge (TakeOrderedAndProject), not a full sort."""
    return df.orderBy(*order).limit(k)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
