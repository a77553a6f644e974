"""Report jobs: save a result and reload it as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.activity import monthly_transaction_count
from ledgerlens.session import shared_dir
from ledgerlens.sources.sinks import reload_result, write_result

MONTHLY_COUNT_SCHEMA = "month DATE, tx_count BIGINT"


def export_and_reload(df: DataFrame, path: str, schema: str, fmt: str = "json") -> DataFrame:
    """Write ``df`` as the newest result at ``path`` and read it back with a declared schema."""
    write_result(df, path, fmt)
    return reload_result(df.sparkSession, path, schema, fmt)


def result_export_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly transaction counts saved as JSON and reloaded for reporting.

    Without ``out_dir`` the result goes to a new folder below the session's
    shared checkpoint folder.
    """
    target = out_dir or shared_dir(spark, "result_export_reload")
    reloaded = export_and_reload(monthly_transaction_count(spark, tables_dir), target, MONTHLY_COUNT_SCHEMA)
    return reloaded.orderBy(F.col("month"))
