"""Build small export line tables and registry entries inside tests.

Every address, hash and amount here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources.exports import BLOCK_FIELDS, CONTRACT_FIELDS, TRANSACTION_FIELDS
from ledgerlens.sources.registry import ENTRY_SCHEMA

LINE_SCHEMA = "src_file string, line_no bigint, line string"


def csv_line(fields: tuple[str, ...], values: dict) -> str:
    cells = []
    for name in fields:
        v = values.get(name)
        cells.append("" if v is None else str(v))
    return ",".join(cells)


def lines_df(spark: SparkSession, lines: list[str], src_file: str = "export_month=2018-01/part-00000.csv") -> DataFrame:
    rows = [(src_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def tx_lines(spark: SparkSession, records: list[dict], extra: list[str] = ()) -> DataFrame:
    header = ",".join(TRANSACTION_FIELDS)
    body = [csv_line(TRANSACTION_FIELDS, r) for r in records]
    return lines_df(spark, [header, *body, *extra])


def block_lines(spark: SparkSession, records: list[dict], extra: list[str] = ()) -> DataFrame:
    header = ",".join(BLOCK_FIELDS)
    return lines_df(spark, [header, *[csv_line(BLOCK_FIELDS, r) for r in records], *extra])


def contract_lines(spark: SparkSession, records: list[dict], extra: list[str] = ()) -> DataFrame:
    header = ",".join(CONTRACT_FIELDS)
    return lines_df(spark, [header, *[csv_line(CONTRACT_FIELDS, r) for r in records], *extra])


REGISTRY_SCHEMA = T.StructType([T.StructField("entry_key", T.StringType()), *ENTRY_SCHEMA.fields])


def registry_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    names = [f.name for f in REGISTRY_SCHEMA.fields]
    return spark.createDataFrame([tuple(e.get(n) for n in names) for e in entries], REGISTRY_SCHEMA)
