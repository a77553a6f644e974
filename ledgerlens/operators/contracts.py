"""Smart-contract analyses: which contracts receive the most, who calls them,
how token contracts are used, and how contract records merge.

Contract addresses join transaction recipients exactly (case-sensitive); a
null recipient (a contract creation) never matches.  The contract dimension
grows with the chain, so it is never broadcast by assumption: transaction
records are first reduced per recipient (and month where needed), which
shrinks the large side before it meets the contracts in a shuffle join that
adaptive execution may turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.common import computed_once, top_k, wei_sum

# Number of leading characters of call data that name the called function:
# '0x' and four bytes in hex.
SELECTOR_LENGTH = 10

# Binary logarithm of a distinct-count sketch's size: a standard error below 1%.
SKETCH_PRECISION = 14


def contract_addresses(contracts: DataFrame) -> DataFrame:
    """Distinct non-null contract addresses."""
    return contracts.where(F.col("address").isNotNull()).select("address").distinct()


def _credited(tx: DataFrame) -> DataFrame:
    """Records that credit value to a recipient: valid value and block
    number, non-null recipient."""
    return tx.where(
        F.col("value").isNotNull() & F.col("block_number").isNotNull() & F.col("to_address").isNotNull()
    )


def contract_call_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract address: exact Wei credited, calls, and gas sum and count
    over calls with a valid gas.  Aggregated before the join."""
    per_recipient = _credited(tx).groupBy(F.col("to_address").alias("address")).agg(
        wei_sum("value").alias("total_wei"),
        F.count(F.lit(1)).alias("calls"),
        wei_sum("gas").alias("gas_sum"),
        F.count("gas").alias("gas_count"),
    )
    return per_recipient.join(contracts.select("address"), "address", "left_semi")


def top_contracts_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10, dedupe: bool = True) -> DataFrame:
    """The ``k`` contracts credited the most Wei; ties by address.

    ``dedupe=False`` lets a contract listed n times fill n slots
    (``top_contracts_per_listing``)."""
    if not dedupe:
        return top_contracts_per_listing(tx, contracts, k)
    totals = contract_call_totals(tx, contracts).select("address", "total_wei")
    return top_k(totals, k, F.desc("total_wei"), F.asc("address"))


def top_contracts_per_listing(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """As ``top_contracts_by_value``, but an address with n contract records
    yields n candidate rows, so a repeated contract fills several slots."""
    per_recipient = _credited(tx).groupBy(F.col("to_address").alias("address")).agg(
        wei_sum("value").alias("total_wei")
    )
    listed = contracts.where(F.col("address").isNotNull()).select("address")
    return top_k(per_recipient.join(listed, "address", "inner"), k, F.desc("total_wei"), F.asc("address"))


def with_rank(top: DataFrame, *order) -> DataFrame:
    """Add a 1-based ``rank`` to a top-k table.  Run after the limit, so the
    single window partition holds only k rows."""
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns).orderBy("rank")


def ranked_top_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    top = top_contracts_by_value(tx, contracts, k)
    return with_rank(top, F.desc("total_wei"), F.asc("address"))


def top_contracts_gas_vs_average(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Top contracts by Wei with their mean gas per call against the mean
    over all contract calls.

    The overall mean is a scalar subquery over the per-contract totals, which
    are computed once for both.
    """
    totals = computed_once(contract_call_totals(tx, contracts))
    overall = totals.agg((wei_sum("gas_sum").cast("double") / F.sum("gas_count")).alias("m"))
    top = top_k(totals, k, F.desc("total_wei"), F.asc("address"))
    avg_gas = F.when(F.col("gas_count") > 0, F.col("gas_sum").cast("double") / F.col("gas_count"))
    return (
        top.select("address", "total_wei", avg_gas.alias("avg_gas"), overall.scalar().alias("overall_avg_gas"))
        .withColumn("above_average", F.col("avg_gas") > F.col("overall_avg_gas"))
        .orderBy(F.desc("total_wei"), F.asc("address"))
    )


def contract_gas_value_correlation(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Sample Pearson correlation, across contracts with at least one valid
    gas value, between mean gas per call and total Wei received."""
    pts = contract_call_totals(tx, contracts).where(F.col("gas_count") > 0).select(
        (F.col("gas_sum").cast("double") / F.col("gas_count")).alias("x"),
        F.col("total_wei").cast("double").alias("y"),
    )
    s = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("cxy"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    r = F.try_divide(F.col("cxy"), F.col("sx") * F.col("sy"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    ok = (F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    return s.select(F.col("n").alias("n_contracts"), F.when(ok, bounded).alias("pearson_r"))


def _dated_calls(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("month").isNotNull() & F.col("to_address").isNotNull())


def top_contracts_by_call_count(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts called by the most dated records; ties by address."""
    calls = _dated_calls(tx).groupBy(F.col("to_address").alias("address")).agg(
        F.count(F.lit(1)).alias("calls")
    )
    return top_k(calls.join(contracts.select("address"), "address", "left_semi"), k,
                 F.desc("calls"), F.asc("address"))


def contract_monthly_value(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Calls and exact Wei per contract and month, for every contract."""
    monthly = (
        tx.where(F.col("month").isNotNull() & F.col("value").isNotNull() & F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("address"), "month")
        .agg(F.count(F.lit(1)).alias("calls"), wei_sum("value").alias("total_wei"))
    )
    return monthly.join(contracts.select("address"), "address", "left_semi")


def top_contracts_monthly_series(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Monthly records and Wei for each of the top ``k`` contracts by value.

    One read of the records: credited records are reduced per (contract,
    month), with records lacking a valid timestamp kept under a null month so
    the totals that rank the contracts stay complete.  Each contract's dated
    months are then gathered into one list -- bounded by the number of
    calendar months covered, not by the data -- next to its total, the top k
    contracts are taken, and their lists unpacked.
    """
    per = (
        _credited(tx)
        .groupBy(F.col("to_address").alias("address"), "month")
        .agg(F.count(F.lit(1)).alias("tx_count"), wei_sum("value").alias("total_wei"))
        .join(contracts.select("address"), "address", "left_semi")
    )
    dated = F.when(F.col("month").isNotNull(), F.struct("month", "tx_count", "total_wei"))
    per_contract = per.groupBy("address").agg(
        wei_sum("total_wei").alias("total"), F.collect_list(dated).alias("series")
    )
    top = top_k(per_contract, k, F.desc("total"), F.asc("address"))
    return top.select("address", F.inline("series")).orderBy("address", "month")


def contract_types(contracts: DataFrame, *more: Column) -> DataFrame:
    """Per address: 'erc20' if any record says is_erc20, else 'erc721' if any
    says is_erc721, else 'other'; ``more`` adds other aggregates of its records."""
    flags = contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.max(F.coalesce("is_erc20", F.lit(False))).alias("erc20"),
        F.max(F.coalesce("is_erc721", F.lit(False))).alias("erc721"), *more,
    )
    kind = F.when(F.col("erc20"), "erc20").when(F.col("erc721"), "erc721").otherwise("other")
    return flags.withColumn("contract_type", kind).drop("erc20", "erc721")


def erc_type_activity_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly calls and exact Wei to contracts by token standard."""
    per = _dated_calls(tx).groupBy(F.col("to_address").alias("address"), "month").agg(
        F.count(F.lit(1)).alias("calls"), wei_sum("value").alias("wei")
    )
    typed = per.join(contract_types(contracts), "address", "inner")
    return (
        typed.groupBy("month", "contract_type")
        .agg(
            F.sum("calls").cast("bigint").alias("calls"),
            F.coalesce(wei_sum("wei"), F.lit(0).cast("decimal(38,0)")).alias("total_wei"),
        )
        .orderBy("month", "contract_type")
    )


def gas_price_by_contract_type_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Mean gas price (exact sum over count, as a double) of dated calls
    with a valid gas price, per month and token standard of the called
    contract.  Calls are reduced per (contract, month) before the join."""
    per = (
        tx.where(F.col("month").isNotNull() & F.col("to_address").isNotNull() & F.col("gas_price").isNotNull())
        .groupBy(F.col("to_address").alias("address"), "month")
        .agg(wei_sum("gas_price").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    typed = per.join(contract_types(contracts), "address", "inner")
    return (
        typed.groupBy("month", "contract_type")
        .agg(
            F.sum("n").cast("bigint").alias("calls"),
            (wei_sum("s").cast("double") / F.sum("n")).alias("avg_gas_price_wei"),
        )
        .orderBy("month", "contract_type")
    )


def contracts_created_monthly(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """New contracts per UTC month of their creation block and token standard.

    A contract's creation block is its smallest valid block number; the month
    comes from the smallest valid timestamp among block records with that
    number, and is null when there is none.
    """
    typed = contract_types(contracts, F.min("block_number").alias("number")).where(F.col("number").isNotNull())
    block_month = (
        blocks.where(F.col("number").isNotNull() & F.col("month").isNotNull())
        .groupBy("number")
        .agg(F.min("month").alias("month"))
    )
    dated = typed.join(block_month, "number", "left")
    return (
        dated.groupBy("month", "contract_type")
        .agg(F.count(F.lit(1)).alias("contracts"))
        .orderBy(F.asc_nulls_last("month"), "contract_type")
    )


def contract_call_share_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per month: dated records, those calling a known contract, and the share.

    One pass over the records: they are counted per (recipient, month), the
    counts meet the distinct contract addresses in a left join, and the
    monthly totals and contract calls are summed together.
    """
    per = (
        tx.where(F.col("month").isNotNull())
        .groupBy(F.col("to_address").alias("address"), "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flagged = per.join(contract_addresses(contracts).withColumn("is_contract", F.lit(True)), "address", "left")
    monthly = flagged.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(F.col("is_contract"), F.col("n"))), F.lit(0)).cast("bigint").alias("contract_calls"),
    )
    return monthly.withColumn("share", F.col("contract_calls") / F.col("records")).orderBy("month")


def function_selector_usage(tx: DataFrame) -> DataFrame:
    """Calls and distinct called addresses per 4-byte function selector."""
    calls = tx.where(
        F.col("to_address").isNotNull()
        & F.startswith(F.col("input"), F.lit("0x"))
        & (F.length("input") >= SELECTOR_LENGTH)
    ).select(F.lower(F.substring("input", 1, SELECTOR_LENGTH)).alias("selector"), "to_address")
    per_pair = calls.groupBy("selector", "to_address").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("selector")
        .agg(F.sum("n").cast("bigint").alias("calls"), F.count(F.lit(1)).alias("addresses"))
        .orderBy(F.desc("calls"), F.asc("selector"))
    )


def contract_code_clones(contracts: DataFrame) -> DataFrame:
    """Bytecode deployed at two or more distinct addresses.

    Code is counted by its SHA-256 digest; the text itself is fetched only for
    digests that several addresses have, from the record of the first address.
    """
    code = contracts.where(
        F.col("address").isNotNull() & F.col("bytecode").isNotNull() & (F.col("bytecode") != "0x")
    ).select("address", "bytecode", F.sha2("bytecode", 256).alias("digest"))
    groups = (
        code.select("digest", "address").distinct().groupBy("digest")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.min("address").alias("first_address"))
        .where(F.col("n_contracts") >= 2)
    )
    texts = code.select("digest", F.col("address").alias("first_address"), "bytecode")
    return (
        texts.join(groups, ["digest", "first_address"]).dropDuplicates(["digest", "first_address"])
        .select("bytecode", "first_address", "n_contracts", F.length("bytecode").alias("code_length"))
        .orderBy(F.desc("n_contracts"), F.asc("first_address"))
    )


DIMENSION_COLUMNS = ("address", "records", "first_block", "is_erc20", "is_erc721", "conflicting")


def contract_dimension_state(contracts: DataFrame) -> DataFrame:
    """Mergeable per-address state: counts, smallest block, flags (true wins
    over false, nulls ignored) and the smallest and largest digest of the line
    texts, which differ exactly when the records conflict.  Needs the raw ``line``."""
    digest = F.unhex(F.sha2("line", 256))
    return contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("block_number").alias("first_block"),
        F.max("is_erc20").alias("is_erc20"),
        F.max("is_erc721").alias("is_erc721"),
        F.min(digest).alias("min_line"),
        F.max(digest).alias("max_line"),
    )


def merge_contract_dimension(states: DataFrame) -> DataFrame:
    """Merge dimension states of several parts by address; merging is
    associative, so merging per file equals merging everything at once."""
    return states.groupBy("address").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.min("first_block").alias("first_block"),
        F.max("is_erc20").alias("is_erc20"),
        F.max("is_erc721").alias("is_erc721"),
        F.min("min_line").alias("min_line"),
        F.max("max_line").alias("max_line"),
    )


def dimension_view(state: DataFrame) -> DataFrame:
    """The published dimension columns of a dimension state."""
    return state.select(
        *DIMENSION_COLUMNS[:-1], (F.col("min_line") != F.col("max_line")).alias("conflicting")
    )


def contract_dimension(contracts: DataFrame) -> DataFrame:
    """One row per contract address merged from all its records.

    Needs the raw ``line`` of each record to tell conflicting copies apart.
    """
    return dimension_view(contract_dimension_state(contracts))


def approx_distinct_senders_per_contract(tx: DataFrame, contracts: DataFrame, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Estimated distinct senders per called contract.

    Calls of other recipients go before anything is counted.  The sketch stores
    few senders exactly and grows with their number, so rarely called
    contracts cost a few bytes and have exact counts.
    """
    calls = tx.where(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
    called = calls.select(F.col("to_address").alias("address"), "from_address").join(
        contracts.select("address"), "address", "left_semi")
    sketch = F.hll_sketch_agg("from_address", F.lit(precision))
    return called.groupBy("address").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_senders"))


def monthly_average_contract_gas(tx: DataFrame, contracts: DataFrame, dedupe: bool = True) -> DataFrame:
    """Mean gas supplied to calls of known contracts per month; an address
    listed twice does not weigh its calls twice (``dedupe=False``: it does)."""
    if not dedupe:
        return monthly_average_contract_gas_per_listing(tx, contracts)
    per = _gas_calls(tx)
    joined = per.join(contracts.select("address"), "address", "left_semi")
    return _monthly_weighted_gas(joined)


def monthly_average_contract_gas_per_listing(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """As ``monthly_average_contract_gas`` but a contract listed n times
    weighs its calls n times."""
    listed = contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count(F.lit(1)).alias("w")
    )
    per = _gas_calls(tx).join(listed, "address", "inner")
    weighted = per.select(
        "month",
        (F.col("gas_sum") * F.col("w")).alias("gas_sum"),
        (F.col("n") * F.col("w")).alias("n"),
    )
    return _monthly_weighted_gas(weighted)


def _gas_calls(tx: DataFrame) -> DataFrame:
    """Gas sums and counts per (recipient, month) over records with valid
    gas, gas_price and timestamp."""
    rows = tx.where(
        F.col("month").isNotNull()
        & F.col("gas").isNotNull()
        & F.col("gas_price").isNotNull()
        & F.col("to_address").isNotNull()
    )
    return rows.groupBy(F.col("to_address").alias("address"), "month").agg(
        F.sum(F.col("gas").cast("decimal(38,0)")).alias("gas_sum"), F.count(F.lit(1)).alias("n")
    )


def _monthly_weighted_gas(per: DataFrame) -> DataFrame:
    return (
        per.groupBy("month")
        .agg((F.sum("gas_sum").cast("double") / F.sum("n")).alias("avg_gas"))
        .orderBy("month")
    )

