"""Jobs built on estimates, graph reach and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import approx, graph, models, ranks
from ledgerlens.plans import load
from ledgerlens.plans.activity import monthly_transaction_count
from ledgerlens.plans.sql_tables import SCAMS_CTE, TX_CTE, with_tables


def approx_monthly_active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders per month within a stated error."""
    return approx.approx_monthly_active_senders(load.transactions(spark, tables_dir))


# The estimate is checked against this exact count within its error bound.
APPROX_MONTHLY_ACTIVE_SENDERS_EXACT_SQL = with_tables(TX_CTE) + """
SELECT month, CAST(count(DISTINCT from_address) AS DOUBLE) AS approx_senders
FROM tx WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""


def approx_heavy_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses receiving at least one percent of all transactions."""
    return approx.heavy_recipients(load.transactions(spark, tables_dir))


APPROX_HEAVY_RECIPIENTS_SQL = with_tables(TX_CTE) + """
SELECT to_address, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM tx WHERE to_address IS NOT NULL) AS approx_share
FROM tx WHERE to_address IS NOT NULL GROUP BY to_address
HAVING count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM tx WHERE to_address IS NOT NULL) >= 0.01
ORDER BY approx_share DESC, to_address
"""


def scam_fund_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses within three transfer hops of reported scam addresses."""
    return graph.scam_fund_reach(load.transactions(spark, tables_dir), load.scams(spark, tables_dir), 3)


SCAM_FUND_REACH_SQL = with_tables(TX_CTE, SCAMS_CTE, """e AS (
  SELECT DISTINCT from_address AS src, to_address AS dst FROM tx
  WHERE value > 0 AND from_address IS NOT NULL AND to_address IS NOT NULL
), s AS (SELECT DISTINCT address FROM scam_rows),
h1 AS (SELECT DISTINCT dst AS address FROM e WHERE src IN (SELECT address FROM s)),
n1 AS (SELECT address FROM h1 WHERE address NOT IN (SELECT address FROM s)),
h2 AS (SELECT DISTINCT dst AS address FROM e WHERE src IN (SELECT address FROM n1)),
n2 AS (SELECT address FROM h2 WHERE address NOT IN (SELECT address FROM s)
         AND address NOT IN (SELECT address FROM n1)),
h3 AS (SELECT DISTINCT dst AS address FROM e WHERE src IN (SELECT address FROM n2)),
n3 AS (SELECT address FROM h3 WHERE address NOT IN (SELECT address FROM s)
         AND address NOT IN (SELECT address FROM n1) AND address NOT IN (SELECT address FROM n2))""") + """
SELECT address, 1 AS hops FROM n1 UNION ALL SELECT address, 2 FROM n2 UNION ALL SELECT address, 3 FROM n3
ORDER BY hops, address
"""


def monthly_activity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of transaction counts for the six months after the data."""
    return models.monthly_activity_forecast(monthly_transaction_count(spark, tables_dir), 6)


def scam_recipient_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses scored by a model of how much they look like scam recipients."""
    return models.scam_recipient_classifier(load.transactions(spark, tables_dir), load.scams(spark, tables_dir))


def address_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address's standing in the network of transactions, whatever money it received."""
    return ranks.page_rank(ranks.transaction_links(load.transactions(spark, tables_dir)))
