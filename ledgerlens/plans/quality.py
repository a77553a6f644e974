"""Jobs about export quality: rejected lines, repeated and late records, and
the hash-keyed merge of the transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import consistency
from ledgerlens.operators import quality as ops
from ledgerlens.plans import load
from ledgerlens.plans.merge import upsert_transactions
from ledgerlens.plans.sql_tables import BLOCKS_CTE, RECEIPTS_CTE, TX_CTE, with_tables
from ledgerlens.session import shared_dir
from ledgerlens.sources.exports import BLOCKS, CONTRACTS, TRANSACTIONS


def export_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each export file that are not records, by reason."""
    return ops.export_reject_summary(
        {
            "transactions": (load.lines(spark, tables_dir, load.TX_LINES), TRANSACTIONS),
            "blocks": (load.lines(spark, tables_dir, load.BLOCK_LINES), BLOCKS),
            "contracts": (load.lines(spark, tables_dir, load.CONTRACT_LINES), CONTRACTS),
        }
    )


def dedupe_transactions(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """One row per transaction hash, the latest exported copy winning.

    The export is upserted into the hash-keyed table at ``table_dir`` (a new
    folder below the shared checkpoint folder by default); merging the same
    export again changes nothing."""
    target = table_dir or shared_dir(spark, "dedupe_transactions")
    return upsert_transactions(spark, load.lines(spark, tables_dir, load.TX_LINES), target)


DEDUPE_TRANSACTIONS_SQL = with_tables(TX_CTE) + """
SELECT hash, block_number, transaction_index, from_address, to_address, value, gas, gas_price,
       block_timestamp, src_file, copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY hash) AS copies,
         row_number() OVER (PARTITION BY hash ORDER BY src_file DESC, line_no DESC) AS rn
  FROM tx WHERE hash IS NOT NULL)
WHERE rn = 1
"""


def duplicate_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction hashes exported more than once, and whether copies agree."""
    return ops.duplicate_transaction_report(
        load.transactions(spark, tables_dir, keep=("src_file", "line_no", "line"))
    )


DUPLICATE_TRANSACTION_REPORT_SQL = with_tables(TX_CTE) + """
SELECT hash, count(*) AS copies, count(DISTINCT line) AS versions, count(DISTINCT src_file) AS files
FROM tx WHERE hash IS NOT NULL GROUP BY hash HAVING count(*) >= 2 ORDER BY copies DESC, hash
"""


def late_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export month, transactions filed later than their own month."""
    return ops.late_transaction_report(load.transactions(spark, tables_dir))


LATE_TRANSACTION_REPORT_SQL = with_tables(TX_CTE, """e AS (
  SELECT CAST(regexp_extract(src_file, 'export_month=([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE) AS export_month,
         month FROM tx WHERE month IS NOT NULL AND regexp_matches(src_file, 'export_month=[0-9]{4}-[0-9]{2}')
)""") + """
SELECT export_month, count(*) FILTER (WHERE month < export_month) AS late_count, count(*) AS records,
  CAST(max((year(export_month) * 12 + month(export_month)) - (year(month) * 12 + month(month)))
       FILTER (WHERE month < export_month) AS INTEGER) AS max_lag_months
FROM e GROUP BY export_month HAVING count(*) FILTER (WHERE month < export_month) > 0 ORDER BY export_month
"""


EXPORT_REJECT_SUMMARY_SQL = """
WITH l AS (
  SELECT 'transactions' AS export, src_file, line, 15 AS width, 'hash' AS head FROM tx_lines
  UNION ALL SELECT 'blocks', src_file, line, 19, 'number' FROM block_lines
  UNION ALL SELECT 'contracts', src_file, line, 6, 'address' FROM contract_lines
), c AS (
  SELECT export, src_file, line, width, head,
    CASE WHEN strpos(line, '"') = 0 THEN string_split(line, ',')
         ELSE regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) END AS cells
  FROM l
), r AS (
  SELECT export, src_file,
    CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
         WHEN (CASE WHEN cells[1] LIKE '"%"' AND length(cells[1]) >= 2
                    THEN replace(cells[1][2:length(cells[1]) - 1], '""', '"') ELSE cells[1] END) = head THEN 'header'
         WHEN len(cells) < width THEN 'too_few_fields'
         WHEN len(cells) > width THEN 'too_many_fields' END AS reason
  FROM c
)
SELECT export, src_file, reason, count(*) AS line_count FROM r WHERE reason IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def sender_nonce_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders whose exported nonces skip values."""
    return ops.sender_nonce_gaps(load.transactions(spark, tables_dir))


SENDER_NONCE_GAPS_SQL = with_tables(TX_CTE) + """
SELECT from_address, count(DISTINCT nonce) AS nonces, min(nonce) AS min_nonce, max(nonce) AS max_nonce,
       max(nonce) - min(nonce) + 1 - count(DISTINCT nonce) AS missing
FROM tx WHERE from_address IS NOT NULL AND nonce IS NOT NULL GROUP BY from_address
HAVING max(nonce) - min(nonce) + 1 - count(DISTINCT nonce) > 0
ORDER BY missing DESC, from_address
"""


def export_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose block or receipt is missing or contradicts them, by issue."""
    return consistency.export_consistency_check(load.transactions(spark, tables_dir), load.blocks(spark, tables_dir),
                                                load.receipts(spark, tables_dir))


EXPORT_CONSISTENCY_CHECK_SQL = with_tables(TX_CTE, BLOCKS_CTE, RECEIPTS_CTE) + """
, t AS (SELECT * FROM tx WHERE hash IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hash ORDER BY src_file DESC, line_no DESC) = 1),
b AS (SELECT * FROM blocks WHERE number IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY number ORDER BY src_file DESC, line_no DESC) = 1),
r AS (SELECT * FROM receipts WHERE transaction_hash IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transaction_hash ORDER BY src_file DESC, line_no DESC) = 1)
SELECT hash, 'no_block' AS issue FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.number = t.block_number)
UNION ALL
SELECT t.hash, 'block_differs' FROM t JOIN b ON b.number = t.block_number
WHERE b.hash <> t.block_hash OR b.timestamp <> t.block_timestamp
UNION ALL
SELECT hash, 'no_receipt' FROM t WHERE hash NOT IN (SELECT transaction_hash FROM r)
UNION ALL
SELECT t.hash, 'receipt_differs' FROM t JOIN r ON r.transaction_hash = t.hash
WHERE r.block_number <> t.block_number OR r.transaction_index <> t.transaction_index
UNION ALL
SELECT t.hash, 'gas_exceeded' FROM t JOIN r ON r.transaction_hash = t.hash WHERE r.gas_used > t.gas
UNION ALL
SELECT transaction_hash, 'no_transaction' FROM r WHERE transaction_hash NOT IN (SELECT hash FROM t)
"""
