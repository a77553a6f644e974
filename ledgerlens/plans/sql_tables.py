"""Reference SQL (DuckDB dialect) for the typed export tables.

The query modules state several results a second way, as plain SQL over the
raw tables (``tx_lines``, ``block_lines``, ``contract_lines``,
``scam_registry`` registered as views), and the tests compare the Spark jobs
with it.  This module holds the common table expressions every such
statement starts from: the same reading rules as ``sources.exports`` written
independently in SQL.
"""

from __future__ import annotations

from ledgerlens.sources.exports import BLOCKS, CONTRACTS, RECEIPTS, TRANSACTIONS, ExportSpec

# Cells of a line: split on commas outside double quotes.  The line is
# prefixed with a comma so every cell match starts at a comma.
_CELLS = (
    "CASE WHEN strpos(line, '\"') = 0 THEN string_split(line, ',') "
    "ELSE regexp_extract_all(',' || line || CASE WHEN (length(line) - length(replace(line, '\"', ''))) % 2 = 1 "
    "THEN '\"' ELSE '' END, ',(\"(?:[^\"]|\"\")*\"|[^,\"]*)', 1) END"
)


def _cell(i: int) -> str:
    c = f"c[{i + 1}]"
    return (
        f"nullif(CASE WHEN {c} LIKE '\"%\"' AND length({c}) >= 2 "
        f"THEN replace({c}[2:length({c}) - 1], '\"\"', '\"') ELSE {c} END, '')"
    )


def cells_of(part: int | str) -> str:
    """For a table of lines: an expression ``cells`` with their raw cells ``c``; for
    a number: the text of that cell, counted from 0."""
    if isinstance(part, int):
        return _cell(part)
    return f"cells AS (SELECT src_file, line_no, line, {_CELLS} AS c FROM {part})"


def _integer(expr: str, sql_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(split_part({expr}, '.', 1) AS {sql_type}) END"
    )


def _typed(spec: ExportSpec, i: int, name: str) -> str:
    cell = _cell(i)
    if name in spec.bigint_fields:
        return _integer(cell, "BIGINT")
    if name in spec.decimal_fields:
        return _integer(cell, "DECIMAL(38,0)")
    if name in spec.boolean_fields:
        return f"CASE lower({cell}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if name in spec.list_fields:
        return f"coalesce(string_split({cell}, ','), [])::VARCHAR[]"
    return cell


def month_of(ts: str) -> str:
    """UTC month (a DATE) of epoch seconds; null beyond year 9999."""
    return (
        f"CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER)) AS DATE)"
    )


def _records_cte(name: str, table: str, spec: ExportSpec, ts_field: str | None) -> str:
    typed = ",\n    ".join(f"{_typed(spec, i, f)} AS {f}" for i, f in enumerate(spec.fields))
    first = _cell(0)
    month = ""
    if ts_field:
        month = (
            f",\n    CASE WHEN {ts_field} <= 253402300799 THEN {month_of(ts_field)} END AS month"
        )
    return f"""{name}_cells AS (
  SELECT src_file, line_no, line, {_CELLS} AS c FROM {table}
),
{name}_typed AS (
  SELECT src_file, line_no, line,
    {typed}
  FROM {name}_cells
  WHERE NOT regexp_full_match(line, '\\s*')
    AND coalesce({first} <> '{spec.header_name}', true)
    AND len(c) = {spec.width}
),
{name} AS (
  SELECT *{month} FROM {name}_typed
)"""


TX_CTE = _records_cte("tx", "tx_lines", TRANSACTIONS, "block_timestamp")
BLOCKS_CTE = _records_cte("blocks", "block_lines", BLOCKS, "timestamp")
CONTRACTS_CTE = _records_cte("contracts", "contract_lines", CONTRACTS, None)

WATCHED_TX_CTE = _records_cte("watched", "watched_tx_lines", TRANSACTIONS, "block_timestamp")
RECEIPTS_CTE = _records_cte("receipts", "receipt_lines", RECEIPTS, None)

# Flattened registry rows with an integer id.
SCAMS_CTE = """scams AS (
  SELECT
    CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS id,
    name, url, coin,
    CASE WHEN category = 'Scam' THEN 'Scamming' ELSE category END AS category,
    coalesce(subcategory, '') AS subcategory,
    address, status
  FROM (SELECT *, unnest(addresses) AS address FROM scam_registry)
),
scam_rows AS (SELECT * FROM scams WHERE id IS NOT NULL)"""


def with_tables(*ctes: str) -> str:
    """Start a statement with the given table expressions."""
    return "WITH " + ",\n".join(ctes) + "\n"
