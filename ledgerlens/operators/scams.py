"""Revenue of reported scams.

Scam rows are the flattened registry rows with an integer id
(``sources.registry.scam_rows``).  Each analysis reduces them to the distinct
keys it credits (for example (address, category)), so a listing repeated in
the registry does not multiply revenue; the ``*_per_listing``
variants keep every row on purpose.

The registry is a fixed snapshot of a few thousand entries.  Its reduced
rows are broadcast after a row-count check (``checked_broadcast``), so the
transaction side is matched in place without being shuffled; only matching
records reach the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.common import checked_broadcast, top_k, wei_sum


def _paid(tx: DataFrame) -> DataFrame:
    """Records with a valid value and timestamp and a recipient."""
    return tx.where(
        F.col("value").isNotNull() & F.col("month").isNotNull() & F.col("to_address").isNotNull()
    )


def _match(tx: DataFrame, keys: DataFrame, on: Column | None = None) -> DataFrame:
    """Attach distinct scam keys to matching paid records (exact address)."""
    small = checked_broadcast(keys)
    paid = _paid(tx)
    cond = on if on is not None else paid["to_address"] == small["address"]
    return paid.join(small, cond, "inner")


def top_scams_by_value(tx: DataFrame, scams: DataFrame, k: int = 15, dedupe: bool = True) -> DataFrame:
    """The ``k`` (scam_id, category) pairs whose addresses received the most
    Wei.  An address shared by two scams credits both.  ``dedupe=False``
    keeps repeated registry rows, so a repeated listing credits again."""
    keys = scams.select("address", F.col("id").alias("scam_id"), "category")
    if dedupe:
        keys = keys.distinct()
    totals = _match(tx, keys).groupBy("scam_id", "category").agg(wei_sum("value").alias("total_wei"))
    return top_k(totals, k, F.desc("total_wei"), F.asc("scam_id"), F.asc("category"))


def monthly_scam_revenue(tx: DataFrame, scams: DataFrame, dedupe: bool = True) -> DataFrame:
    """Exact Wei received per month and category; each record credits each
    category of its address once (``dedupe=False``: once per registry row)."""
    if not dedupe:
        return monthly_scam_revenue_per_listing(tx, scams)
    keys = scams.select("address", "category").distinct()
    return (
        _match(tx, keys)
        .groupBy("month", "category")
        .agg(wei_sum("value").alias("total_wei"))
        .orderBy("month", "category")
    )


def monthly_scam_revenue_per_listing(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """As ``monthly_scam_revenue`` but every registry row credits, so repeated
    listings count several times."""
    keys = scams.select("address", "category")
    return (
        _match(tx, keys)
        .groupBy("month", "category")
        .agg(wei_sum("value").alias("total_wei"))
        .orderBy("month", "category")
    )


def monthly_scam_revenue_case_insensitive(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """As ``monthly_scam_revenue`` but addresses match after lower-casing
    both sides (and trimming the registry side)."""
    trimmed = F.regexp_replace("address", r"^\s+|\s+$", "")
    keys = scams.select(F.lower(trimmed).alias("address"), "category").distinct()
    small = checked_broadcast(keys)
    paid = _paid(tx)
    hits = paid.join(small, F.lower(paid["to_address"]) == small["address"], "inner")
    return (
        hits.groupBy("month", "category")
        .agg(wei_sum("value").alias("total_wei"))
        .orderBy("month", "category")
    )


def scam_category_totals(monthly: DataFrame) -> DataFrame:
    """Whole-period Wei per category from the monthly revenue rows."""
    return (
        monthly.groupBy("category")
        .agg(wei_sum("total_wei").alias("total_wei"))
        .orderBy(F.desc("total_wei"), F.asc("category"))
    )


def scam_revenue_by_status(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Monthly revenue per category and registry status (status as written;
    null is its own group)."""
    keys = scams.select("address", "category", "status").distinct()
    return (
        _match(tx, keys)
        .groupBy("month", "category", "status")
        .agg(wei_sum("value").alias("total_wei"))
        .orderBy("month", "category", F.asc_nulls_first("status"))
    )


def scam_revenue_by_subcategory(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Records and exact Wei per (category, subcategory)."""
    keys = scams.select("address", "category", "subcategory").distinct()
    return (
        _match(tx, keys)
        .groupBy("category", "subcategory")
        .agg(F.count(F.lit(1)).alias("tx_count"), wei_sum("value").alias("total_wei"))
        .orderBy(F.desc("total_wei"), "category", "subcategory")
    )


def scam_activity_summary(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per scam: first and last month paid, payments, exact Wei and distinct
    payers."""
    keys = scams.select("address", F.col("id").alias("scam_id")).distinct()
    return (
        _match(tx, keys)
        .groupBy("scam_id")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("tx_count"),
            wei_sum("value").alias("total_wei"),
            F.count_distinct("from_address").alias("payers"),
        )
        .orderBy("scam_id")
    )


def scam_victims_monthly(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Distinct paying addresses and matching records per month and category."""
    keys = scams.select("address", "category").distinct()
    return (
        _match(tx, keys)
        .groupBy("month", "category")
        .agg(F.count_distinct("from_address").alias("payers"), F.count(F.lit(1)).alias("tx_count"))
        .orderBy("month", "category")
    )


def monthly_scam_share_of_value(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per month: all Wei moved, Wei paid to scam addresses, and the share.

    A left join against the broadcast address set tags each record once,
    however many scams list its recipient, in the same pass that sums all
    value."""
    addrs = checked_broadcast(scams.select("address").distinct().withColumn("is_scam", F.lit(True)))
    valued = tx.where(F.col("value").isNotNull() & F.col("month").isNotNull())
    tagged = valued.join(addrs, valued["to_address"] == addrs["address"], "left")
    agg = tagged.groupBy("month").agg(
        wei_sum("value").alias("total_wei"),
        F.coalesce(wei_sum(F.when(F.col("is_scam"), F.col("value"))), F.lit(0).cast("decimal(38,0)")).alias("scam_wei"),
    )
    share = F.when(F.col("total_wei") != 0, F.col("scam_wei").cast("double") / F.col("total_wei").cast("double"))
    return agg.select("month", "total_wei", "scam_wei", share.alias("share")).orderBy("month")


def scam_address_dimension(scams: DataFrame) -> DataFrame:
    """One row per scam address with the sorted distinct ids and categories
    that list it."""
    per = scams.groupBy("address").agg(
        F.array_sort(F.collect_set("id")).alias("scam_ids"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    return per.select(
        "address", "scam_ids", "categories",
        F.size("scam_ids").alias("n_scams"),
        (F.size("scam_ids") > 1).alias("shared"),
    )


def scam_addresses_never_paid(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Scam addresses no paid record reaches, with their ids and whether the
    listing is mixed-case.

    The paid side is found by matching records against the broadcast address
    set, so the transaction table is never shuffled."""
    listed = scams.groupBy("address").agg(F.array_sort(F.collect_set("id")).alias("scam_ids"))
    addrs = checked_broadcast(scams.select("address").distinct())
    paid = _paid(tx)
    reached = paid.join(addrs, paid["to_address"] == addrs["address"], "inner").select("address").distinct()
    return (
        listed.join(reached, "address", "left_anti")
        .select("address", "scam_ids", (F.col("address") != F.lower("address")).alias("mixed_case"))
        .orderBy("address")
    )


# Registry data-quality issues, in report order.
REGISTRY_ISSUES = (
    "duplicate_record",
    "id_not_integer",
    "legacy_category",
    "missing_subcategory",
    "mixed_case_address",
    "no_addresses",
    "repeated_address",
)


def scam_registry_quality_report(entries: DataFrame) -> DataFrame:
    """Registry entries per data-quality issue; an entry counts under every
    issue it has."""
    others = [c for c in entries.columns if c != "entry_key"]
    dup_groups = (
        entries.groupBy(*others).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
        .withColumn("_dup", F.lit(True))
    )
    # Null-safe equality: two entries with the same nulls are the same record.
    cond = [entries[c].eqNullSafe(dup_groups[c]) for c in others]
    flagged = entries.join(dup_groups, cond, "left").select(entries["*"], dup_groups["_dup"])
    addrs = F.col("addresses")
    checks = {
        "duplicate_record": F.col("_dup").isNotNull(),
        "id_not_integer": F.col("id").isNull() | ~F.col("id").rlike(r"^[0-9]+$"),
        "legacy_category": F.coalesce(F.col("category") == "Scam", F.lit(False)),
        "missing_subcategory": F.col("subcategory").isNull(),
        "mixed_case_address": F.coalesce(F.exists(addrs, lambda a: a != F.lower(a)), F.lit(False)),
        "no_addresses": addrs.isNull() | (F.size(addrs) == 0),
        "repeated_address": F.coalesce(F.size(F.array_distinct(addrs)) < F.size(addrs), F.lit(False)),
    }
    issues = F.filter(
        F.array(*[F.when(cond_, F.lit(name)) for name, cond_ in checks.items()]),
        lambda x: x.isNotNull(),
    )
    return (
        flagged.select(F.explode(issues).alias("issue"))
        .groupBy("issue")
        .agg(F.count(F.lit(1)).alias("entries"))
        .orderBy("issue")
    )


def scam_revenue_pivot(monthly: DataFrame, categories: tuple[str, ...] = ("Phishing", "Scamming", "Fake ICO")) -> DataFrame:
    """Month-by-category matrix of revenue for reports; an empty cell stays
    null.  The category list is fixed so the schema does not depend on data."""
    names = {c: c.lower().replace(" ", "_") + "_wei" for c in categories}
    rows = monthly.where(F.col("category").isin(*categories)).select(
        F.year("month").alias("year"), F.month("month").alias("month_number"), "category", "total_wei"
    )
    wide = rows.groupBy("year", "month_number").pivot("category", list(categories)).agg(
        F.first("total_wei")
    )
    return wide.select(
        "year", "month_number", *[F.col(f"`{c}`").cast("decimal(38,0)").alias(names[c]) for c in categories]
    ).orderBy("year", "month_number")
