"""Jobs over the transaction export: activity over time and per address.

Each job takes a session and a tables folder and returns a DataFrame; the
``*_SQL`` constants state the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import activity as ops
from ledgerlens.plans import load
from ledgerlens.plans.sql_tables import TX_CTE, with_tables

DEFAULT_SERIES_YEAR = 2017


def monthly_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per UTC month over the whole export."""
    return ops.monthly_transaction_count(load.transactions(spark, tables_dir))


MONTHLY_TRANSACTION_COUNT_SQL = with_tables(TX_CTE) + """
SELECT month, count(*) AS tx_count FROM tx WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""


def monthly_average_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean transaction value in Wei per UTC month."""
    return ops.monthly_average_value(load.transactions(spark, tables_dir))


MONTHLY_AVERAGE_VALUE_SQL = with_tables(TX_CTE) + """
SELECT month, CAST(sum(value) AS DOUBLE) / count(value) AS avg_value_wei
FROM tx WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY month ORDER BY month
"""


def monthly_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wei moved and valued / zero-value transactions per UTC month."""
    return ops.monthly_value_totals(load.transactions(spark, tables_dir))


MONTHLY_VALUE_TOTALS_SQL = with_tables(TX_CTE) + """
SELECT month, count(*) AS tx_count, count(*) FILTER (WHERE value = 0) AS zero_value_count,
       CAST(sum(value) AS DECIMAL(38,0)) AS total_wei
FROM tx WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY month ORDER BY month
"""


def monthly_contract_creations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract-creation transactions per UTC month and their mean gas."""
    return ops.monthly_contract_creations(load.transactions(spark, tables_dir))


MONTHLY_CONTRACT_CREATIONS_SQL = with_tables(TX_CTE) + """
SELECT month, count(*) AS creations, CAST(sum(gas) AS DOUBLE) / count(gas) AS avg_gas
FROM tx WHERE month IS NOT NULL AND to_address IS NULL GROUP BY month ORDER BY month
"""


def daily_transaction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per UTC calendar day."""
    return ops.daily_transaction_count(load.transactions(spark, tables_dir))


DAILY_TRANSACTION_COUNT_SQL = with_tables(TX_CTE) + """
SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER) AS day, count(*) AS tx_count
FROM tx WHERE month IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions by UTC weekday and hour of day."""
    return ops.hourly_activity_profile(load.transactions(spark, tables_dir))


HOURLY_ACTIVITY_PROFILE_SQL = with_tables(TX_CTE) + """
SELECT CAST(isodow(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS INTEGER) AS weekday,
       CAST(floor((block_timestamp % 86400) / 3600) AS INTEGER) AS hour, count(*) AS tx_count
FROM tx WHERE month IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_growth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in transaction counts."""
    return ops.monthly_growth_rates(monthly_transaction_count(spark, tables_dir))


MONTHLY_GROWTH_RATES_SQL = with_tables(TX_CTE, """m AS (
  SELECT month, count(*) AS tx_count FROM tx WHERE month IS NOT NULL GROUP BY month
)""") + """
SELECT a.month, a.tx_count, b.tx_count AS prev_tx_count,
       CAST(a.tx_count AS DOUBLE) / b.tx_count - 1 AS growth
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
ORDER BY a.month
"""


def monthly_series_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transaction counts with calendar labels for charts."""
    return ops.with_calendar(monthly_transaction_count(spark, tables_dir))


MONTHLY_SERIES_CALENDAR_SQL = with_tables(TX_CTE) + """
SELECT month, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_number,
       strftime(month, '%b %Y') AS month_label, strftime(month, '%m/%Y') AS month_key,
       count(*) AS tx_count
FROM tx WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""


def yearly_transaction_series(spark: SparkSession, tables_dir: str, year: int = DEFAULT_SERIES_YEAR) -> DataFrame:
    """One calendar year's monthly transaction counts."""
    return ops.year_slice(monthly_transaction_count(spark, tables_dir), year)


YEARLY_TRANSACTION_SERIES_SQL = with_tables(TX_CTE) + f"""
SELECT month, count(*) AS tx_count FROM tx
WHERE month IS NOT NULL AND year(month) = {DEFAULT_SERIES_YEAR} GROUP BY month ORDER BY month
"""


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC year: transactions, Wei moved and mean gas price."""
    return ops.yearly_summary(load.transactions(spark, tables_dir))


YEARLY_SUMMARY_SQL = with_tables(TX_CTE) + """
SELECT CAST(year(month) AS INTEGER) AS year, count(*) AS tx_count,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_wei,
       CAST(sum(gas_price) AS DOUBLE) / count(gas_price) AS avg_gas_price_wei
FROM tx WHERE month IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sending, receiving and total active addresses per month."""
    return ops.monthly_active_addresses(load.transactions(spark, tables_dir))


MONTHLY_ACTIVE_ADDRESSES_SQL = with_tables(TX_CTE) + """
SELECT month,
  (SELECT count(DISTINCT from_address) FROM tx t WHERE t.month = m.month) AS senders,
  (SELECT count(DISTINCT to_address) FROM tx t WHERE t.month = m.month) AS recipients,
  (SELECT count(DISTINCT a) FROM (
     SELECT from_address AS a FROM tx t WHERE t.month = m.month
     UNION ALL SELECT to_address FROM tx t WHERE t.month = m.month)) AS addresses
FROM (SELECT DISTINCT month FROM tx WHERE month IS NOT NULL) m ORDER BY month
"""


def new_addresses_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses appearing for the first time, per UTC month."""
    return ops.new_addresses_per_month(load.transactions(spark, tables_dir))


NEW_ADDRESSES_PER_MONTH_SQL = with_tables(TX_CTE) + """
SELECT month, count(*) AS new_addresses FROM (
  SELECT a, min(month) AS month FROM (
    SELECT from_address AS a, month FROM tx WHERE month IS NOT NULL AND from_address IS NOT NULL
    UNION ALL SELECT to_address, month FROM tx WHERE month IS NOT NULL AND to_address IS NOT NULL)
  GROUP BY a)
GROUP BY month ORDER BY month
"""


def sender_retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the addresses that first sent in a month send again in later ones."""
    return ops.sender_retention_monthly(load.transactions(spark, tables_dir))


SENDER_RETENTION_MONTHLY_SQL = with_tables(TX_CTE) + """
, sent AS (SELECT DISTINCT from_address, month FROM tx WHERE month IS NOT NULL AND from_address IS NOT NULL),
first AS (SELECT from_address, min(month) AS cohort FROM sent GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort, month, cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM sent JOIN first USING (from_address) JOIN sizes USING (cohort) GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def address_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: transactions and Wei sent and received, first and last month."""
    return ops.address_activity_summary(load.transactions(spark, tables_dir))


ADDRESS_ACTIVITY_SUMMARY_SQL = with_tables(TX_CTE, """v AS (
  SELECT * FROM tx WHERE month IS NOT NULL AND value IS NOT NULL
)""") + """
SELECT address,
  count(*) FILTER (WHERE side = 's') AS sent_count,
  CAST(coalesce(sum(value) FILTER (WHERE side = 's'), 0) AS DECIMAL(38,0)) AS sent_wei,
  count(*) FILTER (WHERE side = 'r') AS received_count,
  CAST(coalesce(sum(value) FILTER (WHERE side = 'r'), 0) AS DECIMAL(38,0)) AS received_wei,
  min(month) AS first_month, max(month) AS last_month
FROM (
  SELECT from_address AS address, 's' AS side, value, month FROM v WHERE from_address IS NOT NULL
  UNION ALL SELECT to_address, 'r', value, month FROM v WHERE to_address IS NOT NULL)
GROUP BY address
"""


def top_senders_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sending addresses that moved the most Wei."""
    return ops.top_senders_by_value(load.transactions(spark, tables_dir), 10)


TOP_SENDERS_BY_VALUE_SQL = with_tables(TX_CTE) + """
SELECT from_address, CAST(sum(value) AS DECIMAL(38,0)) AS total_wei, count(*) AS tx_count
FROM tx WHERE month IS NOT NULL AND value IS NOT NULL AND from_address IS NOT NULL
GROUP BY from_address ORDER BY total_wei DESC, from_address LIMIT 10
"""


def whale_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction moving at least 1,000 ether."""
    return ops.whale_transfers(load.transactions(spark, tables_dir))


WHALE_TRANSFERS_SQL = with_tables(TX_CTE) + """
SELECT src_file, line_no, hash, block_number, from_address, to_address, value AS value_wei, month
FROM tx WHERE month IS NOT NULL AND value >= CAST('1000000000000000000000' AS DECIMAL(38,0))
ORDER BY value_wei DESC, src_file, line_no
"""


def value_magnitude_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions and Wei per year by order of magnitude of value."""
    return ops.value_magnitude_histogram(load.transactions(spark, tables_dir))


VALUE_MAGNITUDE_HISTOGRAM_SQL = with_tables(TX_CTE) + """
SELECT CAST(year(month) AS INTEGER) AS year,
       CAST(CASE WHEN value = 0 THEN -1 ELSE length(CAST(value AS VARCHAR)) - 1 END AS INTEGER) AS magnitude,
       count(*) AS tx_count, CAST(sum(value) AS DECIMAL(38,0)) AS total_wei
FROM tx WHERE month IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def contract_deployers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten addresses that sent the most contract-creation transactions."""
    return ops.contract_deployers(load.transactions(spark, tables_dir), 10)


CONTRACT_DEPLOYERS_SQL = with_tables(TX_CTE) + """
SELECT from_address AS address, count(*) AS creations, min(month) AS first_month, max(month) AS last_month
FROM tx WHERE month IS NOT NULL AND to_address IS NULL AND from_address IS NOT NULL
GROUP BY from_address ORDER BY creations DESC, address LIMIT 10
"""
