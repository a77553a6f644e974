"""Transaction activity over time and per address.

Every function takes typed transaction records (``sources.exports.
parse_transactions``) and returns a DataFrame.  A record "has a valid
timestamp" when its ``month`` is not null.  Repeated export lines count each
time unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    bounded_timestamp,
    month_key,
    month_label,
    utc_date,
    utc_year,
)
from ledgerlens.operators.common import computed_once, count_if, mean_of, top_k, wei_sum

WHALE_MIN_WEI = 10**21  # 1,000 ether


def _dated(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("month").isNotNull())


def _valued(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("month").isNotNull() & F.col("value").isNotNull())


def monthly_transaction_count(tx: DataFrame) -> DataFrame:
    """Records per UTC month; months without records are absent."""
    return (
        _dated(tx).groupBy("month").agg(F.count(F.lit(1)).alias("tx_count")).orderBy("month")
    )


def monthly_average_value(tx: DataFrame) -> DataFrame:
    """Mean value in Wei per month, zero values and creations included."""
    return (
        _valued(tx).groupBy("month").agg(mean_of("value").alias("avg_value_wei")).orderBy("month")
    )


def monthly_value_totals(tx: DataFrame) -> DataFrame:
    """Records, zero-value records and exact Wei moved per month."""
    return (
        _valued(tx)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            count_if(F.col("value") == 0).alias("zero_value_count"),
            wei_sum("value").alias("total_wei"),
        )
        .orderBy("month")
    )


def monthly_contract_creations(tx: DataFrame) -> DataFrame:
    """Contract creations (no recipient) per month and the gas they supply."""
    creations = _dated(tx).where(F.col("to_address").isNull())
    return (
        creations.groupBy("month")
        .agg(F.count(F.lit(1)).alias("creations"), mean_of("gas").alias("avg_gas"))
        .orderBy("month")
    )


def daily_transaction_count(tx: DataFrame) -> DataFrame:
    """Records per UTC calendar day."""
    days = _dated(tx).select(utc_date(bounded_timestamp("block_timestamp")).alias("day"))
    return days.groupBy("day").agg(F.count(F.lit(1)).alias("tx_count")).orderBy("day")


def hourly_activity_profile(tx: DataFrame) -> DataFrame:
    """Records by UTC weekday (1 = Monday .. 7 = Sunday) and hour of day."""
    ts = bounded_timestamp("block_timestamp")
    slots = _dated(tx).select(
        (F.weekday(utc_date(ts)) + 1).alias("weekday"),
        F.floor((ts % 86400) / 3600).cast("int").alias("hour"),
    )
    return (
        slots.groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("tx_count"))
        .orderBy("weekday", "hour")
    )


def monthly_growth_rates(counts: DataFrame) -> DataFrame:
    """Month-over-month change of a monthly count series.

    The previous month is found by an equi-join on the month shifted by one,
    so gaps are never bridged and no window has to gather the whole series
    into one partition.
    """
    counts = computed_once(counts)
    prev = counts.select(
        F.add_months("month", 1).alias("month"), F.col("tx_count").alias("prev_tx_count")
    )
    return (
        counts.join(prev, "month", "left")
        .select(
            "month",
            "tx_count",
            "prev_tx_count",
            (F.col("tx_count") / F.col("prev_tx_count") - 1).alias("growth"),
        )
        .orderBy("month")
    )


def with_calendar(series: DataFrame) -> DataFrame:
    """Calendar columns for a monthly series: year, month number, 'Jan 2018'
    style label and '01/2018' style key."""
    return series.select(
        "month",
        F.year("month").alias("year"),
        F.month("month").alias("month_number"),
        month_label("month").alias("month_label"),
        month_key("month").alias("month_key"),
        *[c for c in series.columns if c != "month"],
    ).orderBy("month")


def series_years(series: DataFrame) -> DataFrame:
    """The distinct calendar years a monthly series covers, ascending."""
    return series.select(F.year("month").alias("year")).distinct().orderBy("year")


def year_slice(series: DataFrame, year: int) -> DataFrame:
    """Rows of a monthly series that fall in calendar ``year``."""
    return series.where(F.year("month") == F.lit(year)).orderBy("month")


def yearly_summary(tx: DataFrame) -> DataFrame:
    """Per UTC year: records, exact Wei moved and mean gas price."""
    years = _dated(tx).select(
        utc_year(bounded_timestamp("block_timestamp")).alias("year"), "value", "gas_price"
    )
    return (
        years.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.coalesce(wei_sum("value"), F.lit(0).cast("decimal(38,0)")).alias("total_wei"),
            mean_of("gas_price").alias("avg_gas_price_wei"),
        )
        .orderBy("year")
    )


def _address_roles(tx: DataFrame) -> DataFrame:
    """(month, address, is_sender, is_recipient) rows, one per side of a
    record, produced in a single pass over the records."""
    sides = _dated(tx).select(
        "month",
        F.inline(F.array(
            F.struct(F.col("from_address").alias("address"), F.lit(1).alias("is_sender"),
                     F.lit(0).alias("is_recipient")),
            F.struct(F.col("to_address").alias("address"), F.lit(0).alias("is_sender"),
                     F.lit(1).alias("is_recipient")),
        )),
    )
    return sides.where(F.col("address").isNotNull())


def monthly_active_addresses(tx: DataFrame) -> DataFrame:
    """Distinct senders, recipients and addresses per month.

    One shuffle on (month, address) makes each pair distinct, keeping whether
    it sent and/or received; the monthly counts are then plain sums, so no
    group holds more than one row per address.
    """
    pairs = _address_roles(tx).groupBy("month", "address").agg(
        F.max("is_sender").alias("s"), F.max("is_recipient").alias("r")
    )
    return (
        pairs.groupBy("month")
        .agg(
            F.sum("s").cast("bigint").alias("senders"),
            F.sum("r").cast("bigint").alias("recipients"),
            F.count(F.lit(1)).alias("addresses"),
        )
        .orderBy("month")
    )


def new_addresses_per_month(tx: DataFrame) -> DataFrame:
    """Addresses counted in the month they first appear on either side."""
    first = _address_roles(tx).groupBy("address").agg(F.min("month").alias("month"))
    return (
        first.groupBy("month").agg(F.count(F.lit(1)).alias("new_addresses")).orderBy("month")
    )


def sender_retention_monthly(tx: DataFrame) -> DataFrame:
    """Of the addresses that first sent in a month (the cohort), how many sent in each month.

    An address brings the set of months in which it sent, so transactions are
    shuffled once, and a busy sender's are combined before that.
    """
    sent = tx.where(F.col("month").isNotNull() & F.col("from_address").isNotNull())
    months = sent.groupBy("from_address").agg(F.collect_set("month").alias("months"))
    counts = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"))
    # All of a cohort sent in its first month, so that is where most did.
    size = F.max("active").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "month", size.alias("cohort_size"), "active", (F.col("active") / size).alias("retention")).orderBy(
        "cohort", "month")


def address_activity_summary(tx: DataFrame) -> DataFrame:
    """Per address: records and exact Wei sent and received, first and last
    active month.  A transfer to oneself counts on both sides.  Each record
    yields its sending and receiving side in one pass."""
    no_wei = F.lit(None).cast("decimal(38,0)")
    sides = _valued(tx).select(
        "month",
        F.inline(F.array(
            F.struct(F.col("from_address").alias("address"), F.lit(1).alias("s"),
                     F.col("value").alias("sv"), F.lit(0).alias("r"), no_wei.alias("rv")),
            F.struct(F.col("to_address").alias("address"), F.lit(0).alias("s"),
                     no_wei.alias("sv"), F.lit(1).alias("r"), F.col("value").alias("rv")),
        )),
    ).where(F.col("address").isNotNull())
    zero = F.lit(0).cast("decimal(38,0)")
    return sides.groupBy("address").agg(
        F.sum("s").cast("bigint").alias("sent_count"),
        F.coalesce(wei_sum("sv"), zero).alias("sent_wei"),
        F.sum("r").cast("bigint").alias("received_count"),
        F.coalesce(wei_sum("rv"), zero).alias("received_wei"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def top_senders_by_value(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders that moved the most Wei (ties by address)."""
    totals = (
        _valued(tx)
        .where(F.col("from_address").isNotNull())
        .groupBy("from_address")
        .agg(wei_sum("value").alias("total_wei"), F.count(F.lit(1)).alias("tx_count"))
    )
    return top_k(totals, k, F.desc("total_wei"), F.asc("from_address"))


def whale_transfers(tx: DataFrame, min_wei: int = WHALE_MIN_WEI) -> DataFrame:
    """Every record moving at least ``min_wei`` (default 1,000 ether)."""
    big = _valued(tx).where(F.col("value") >= F.lit(str(min_wei)).cast("decimal(38,0)"))
    found = big.select(
        "src_file", "line_no", "hash", "block_number", "from_address", "to_address",
        F.col("value").alias("value_wei"), "month",
    )
    # A global sort samples its input first, which would parse every line again.
    return computed_once(found).orderBy(F.desc("value_wei"), "src_file", "line_no")


def value_magnitude_histogram(tx: DataFrame) -> DataFrame:
    """Records and Wei per UTC year and decimal order of magnitude of value
    (digits minus one; -1 for zero)."""
    v = F.col("value")
    rows = _valued(tx).select(
        utc_year(bounded_timestamp("block_timestamp")).alias("year"),
        F.when(v == 0, F.lit(-1)).otherwise(F.length(v.cast("string")) - 1).alias("magnitude"),
        "value",
    )
    return (
        rows.groupBy("year", "magnitude")
        .agg(F.count(F.lit(1)).alias("tx_count"), wei_sum("value").alias("total_wei"))
        .orderBy("year", "magnitude")
    )


def contract_deployers(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders of the most contract-creation records (no
    recipient, valid timestamp), with their first and last month; ties by
    address."""
    creations = _dated(tx).where(F.col("to_address").isNull() & F.col("from_address").isNotNull())
    per = creations.groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("creations"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return top_k(per, k, F.desc("creations"), F.asc("address"))
