"""Parse raw export lines into typed records.

An export arrives as a table of physical lines ``(src_file, line_no, line)``.
A line is a *record* when it is not blank, is not a header (its first field is
the first column name) and splits, on commas outside double quotes, into
exactly the export's number of fields.  Cells are typed by fixed rules: an
empty cell is null and integers follow ``functions.INTEGER_PATTERN``; a bad
cell becomes null instead of failing the job, and each query decides which
nulls it can live with.

Everything is a projection and a filter over the line table, so parsing is
narrow (no shuffle) and scales with the number of input splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    bounded_timestamp,
    to_bigint,
    to_boolean,
    to_decimal,
    utc_month,
)

# Column names of the transaction export, in file order.
TRANSACTION_FIELDS = (
    "hash", "nonce", "block_hash", "block_number", "transaction_index",
    "from_address", "to_address", "value", "gas", "gas_price", "input",
    "block_timestamp", "max_fee_per_gas", "max_priority_fee_per_gas",
    "transaction_type",
)

# Column names of the block export, in file order.
BLOCK_FIELDS = (
    "number", "hash", "parent_hash", "nonce", "sha3_uncles", "logs_bloom",
    "transactions_root", "state_root", "receipts_root", "miner", "difficulty",
    "total_difficulty", "size", "extra_data", "gas_limit", "gas_used",
    "timestamp", "transaction_count", "base_fee_per_gas",
)

# Column names of the contract export, in file order.
CONTRACT_FIELDS = (
    "address", "bytecode", "function_sighashes", "is_erc20", "is_erc721",
    "block_number",
)

# Column names of the receipt export, in file order.
RECEIPT_FIELDS = (
    "transaction_hash", "transaction_index", "block_number",
    "cumulative_gas_used", "gas_used", "contract_address", "status",
)

# Reasons a line is not a record, in the order they are tested.
REJECT_REASONS = ("blank", "header", "too_few_fields", "too_many_fields")

# Split on a comma only when an even number of double quotes follows it, i.e.
# when the comma is outside any quoted cell.  Possessive quantifiers keep the
# look-ahead linear.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


@dataclass(frozen=True)
class ExportSpec:
    """How to read one export: its name, columns and cell types."""

    export: str
    fields: tuple[str, ...]
    bigint_fields: tuple[str, ...] = ()
    decimal_fields: tuple[str, ...] = ()
    boolean_fields: tuple[str, ...] = ()
    list_fields: tuple[str, ...] = ()

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def header_name(self) -> str:
        return self.fields[0]


TRANSACTIONS = ExportSpec(
    export="transactions",
    fields=TRANSACTION_FIELDS,
    bigint_fields=("nonce", "block_number", "transaction_index", "gas",
                   "block_timestamp", "transaction_type"),
    decimal_fields=("value", "gas_price", "max_fee_per_gas",
                    "max_priority_fee_per_gas"),
)

BLOCKS = ExportSpec(
    export="blocks",
    fields=BLOCK_FIELDS,
    bigint_fields=("number", "size", "gas_limit", "gas_used", "timestamp",
                   "transaction_count"),
    decimal_fields=("difficulty", "total_difficulty", "base_fee_per_gas"),
)

CONTRACTS = ExportSpec(
    export="contracts",
    fields=CONTRACT_FIELDS,
    bigint_fields=("block_number",),
    boolean_fields=("is_erc20", "is_erc721"),
    list_fields=("function_sighashes",),
)

RECEIPTS = ExportSpec(
    export="receipts",
    fields=RECEIPT_FIELDS,
    bigint_fields=("transaction_index", "block_number", "cumulative_gas_used", "gas_used", "status"),
)

EXPORTS = {spec.export: spec for spec in (TRANSACTIONS, BLOCKS, CONTRACTS)}


def split_cells(line: Column, quoted: bool = True) -> Column:
    """Split a line into raw cells (quotes still attached).

    Quote-aware by default: lines without any double quote take the plain
    single-character split, the others split only on commas outside quotes;
    a quote left open, as in a line cut inside a quoted list, lasts to the line's end.
    ``quoted=False`` splits on every comma, as naive exports readers do, so a
    quoted cell holding commas makes the line too wide to be a record.
    """
    plain = F.split(line, ",", -1)
    if not quoted:
        return plain
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    closed = F.when(quotes % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)
    return F.when(quotes == 0, plain).otherwise(F.split(closed, _SPLIT_OUTSIDE_QUOTES, -1))


def unquote(cell: Column) -> Column:
    """Drop the quotes around a quoted cell ("" inside stands for one quote);
    an empty cell becomes null."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    stripped = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)
    return F.nullif(stripped, F.lit(""))


def _reason(line: Column, cells: Column, spec: ExportSpec) -> Column:
    n = F.size(cells)
    first = unquote(F.get(cells, 0))
    return (
        F.when(line.rlike(r"^\s*$"), F.lit("blank"))
        .when(first == spec.header_name, F.lit("header"))
        .when(n < spec.width, F.lit("too_few_fields"))
        .when(n > spec.width, F.lit("too_many_fields"))
    )


def with_cells(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Add the raw cells of each line as ``_cells``, computed once per line.

    The one-element explode is deliberate: a generator is a boundary that
    filters on the cells cannot be pushed below, so the optimizer keeps the
    split in one place instead of inlining it into every filter that reads a
    cell.
    """
    return lines.select(
        "*", F.explode(F.array(split_cells(F.col("line"), quoted))).alias("_cells")
    )


def classify_lines(lines: DataFrame, spec: ExportSpec, quoted: bool = True) -> DataFrame:
    """All lines with their raw cells and a ``reason`` (null for records)."""
    cells = with_cells(lines, quoted)
    return cells.withColumn("reason", _reason(F.col("line"), F.col("_cells"), spec))


def _maybe_rejected(line: Column, spec: ExportSpec) -> Column:
    """A cheap test that every non-record passes: a line without quotes that
    has exactly width-1 commas, is not blank and does not start with the
    header name is certainly a record, so only the rest need splitting."""
    commas = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    return (
        (F.instr(line, '"') > 0)
        | (commas != spec.width - 1)
        | F.startswith(line, F.lit(spec.header_name))
        | line.rlike(r"^\s*$")
    )


def rejected_lines(lines: DataFrame, spec: ExportSpec, quoted: bool = True) -> DataFrame:
    """Lines that are not records: src_file, line_no, line, reason.

    Non-records are rare, so lines are first screened with a test that
    needs no split; only the candidates are split and classified."""
    candidates = lines.where(_maybe_rejected(F.col("line"), spec)) if quoted else lines
    return (
        classify_lines(candidates, spec, quoted)
        .where(F.col("reason").isNotNull())
        .select("src_file", "line_no", "line", "reason")
    )


def _typed(spec: ExportSpec, cells: Column) -> list[Column]:
    out = []
    for i, name in enumerate(spec.fields):
        cell = unquote(F.get(cells, i))
        if name in spec.bigint_fields:
            typed = to_bigint(cell)
        elif name in spec.decimal_fields:
            typed = to_decimal(cell)
        elif name in spec.boolean_fields:
            typed = to_boolean(cell)
        elif name in spec.list_fields:
            typed = F.when(cell.isNull(), F.array().cast("array<string>")).otherwise(
                F.split(cell, ",", -1)
            )
        else:
            typed = cell
        out.append(typed.alias(name))
    return out


def parse_records(lines: DataFrame, spec: ExportSpec, keep: tuple[str, ...] = ("src_file", "line_no"),
                  quoted: bool = True) -> DataFrame:
    """Typed records of an export; ``keep`` names line-table columns to carry."""
    classified = classify_lines(lines, spec, quoted).where(F.col("reason").isNull())
    return classified.select(*keep, *_typed(spec, F.col("_cells")))


def _with_month(lines: DataFrame, spec: ExportSpec, ts_field: str, keep: tuple[str, ...],
                quoted: bool) -> DataFrame:
    """Typed records plus the UTC ``month`` of ``ts_field``.

    The month is computed once per record behind its own one-element
    explode: nearly every query filters on it, and without the boundary the
    optimizer would evaluate the month expression again inside each filter.
    """
    records = classify_lines(lines, spec, quoted).where(F.col("reason").isNull())
    ts = to_bigint(unquote(F.get(F.col("_cells"), spec.fields.index(ts_field))))
    month = utc_month(bounded_timestamp(ts))
    dated = records.select(*keep, "_cells", F.explode(F.array(month)).alias("month"))
    return dated.select(*keep, *_typed(spec, F.col("_cells")), "month")


def parse_transactions(lines: DataFrame, keep: tuple[str, ...] = ("src_file", "line_no"),
                       quoted: bool = True) -> DataFrame:
    """Typed transaction records with their UTC ``month``.

    ``month`` is null when block_timestamp is null or beyond year 9999; every
    query treats such a record as having no valid timestamp.
    """
    return _with_month(lines, TRANSACTIONS, "block_timestamp", keep, quoted)


def parse_blocks(lines: DataFrame, keep: tuple[str, ...] = ("src_file", "line_no"),
                 quoted: bool = True) -> DataFrame:
    """Typed block records with the UTC ``month`` of their timestamp."""
    return _with_month(lines, BLOCKS, "timestamp", keep, quoted)


def parse_contracts(lines: DataFrame, keep: tuple[str, ...] = ("src_file", "line_no"),
                    quoted: bool = True) -> DataFrame:
    """Typed contract records; a quoted signature list stays one cell."""
    return parse_records(lines, CONTRACTS, keep, quoted)


def parse_receipts(lines: DataFrame, keep: tuple[str, ...] = ("src_file", "line_no"),
                   quoted: bool = True) -> DataFrame:
    """Typed transaction receipts."""
    return parse_records(lines, RECEIPTS, keep, quoted)
