"""The registry of reported scams: load, flatten, and write as flat CSV.

The registry is one document whose ``result`` map holds an entry per scam:
an id, descriptive fields, a category and a list of addresses.  Analyses need
one row per (scam, address), so ``flatten_scams`` explodes the lists.  The
registry is a fixed snapshot of a few thousand entries, so its flattened form
is a small dimension that the revenue jobs may broadcast once its size has
been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.exports import unquote, with_cells
from ledgerlens.sources.sinks import latest_run, new_run

# One registry entry, as stored in the document's ``result`` map.
ENTRY_FIELDS = (
    "id", "name", "url", "coin", "category", "subcategory", "description",
    "addresses", "reporter", "ip", "status",
)

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField(name, T.ArrayType(T.StringType()) if name == "addresses" else T.StringType())
        for name in ENTRY_FIELDS
    ]
)

# The whole document: {"result": {<key>: <entry>, ...}}.  An explicit map
# type keeps data-dependent keys from becoming columns.
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("result", T.MapType(T.StringType(), ENTRY_SCHEMA))]
)

# Columns of a flattened scam row, in the order of the flat CSV file.
FLAT_FIELDS = ("id", "name", "url", "coin", "category", "subcategory", "address", "status")

# The old spelling of a category, and the spelling it is recoded to.
LEGACY_CATEGORY = "Scam"
CURRENT_CATEGORY = "Scamming"


def read_registry_table(spark: SparkSession, path: str) -> DataFrame:
    """Registry entries stored as a table, one row per map entry (with
    ``entry_key``), read with the document's nested schema."""
    return spark.read.schema(T.StructType([T.StructField("entry_key", T.StringType()), *ENTRY_SCHEMA.fields])).parquet(path)


def read_registry_document(spark: SparkSession, path: str) -> DataFrame:
    """Registry entries from the JSON document, one row per map entry.

    The document is a single multi-line JSON value, read by one task; that
    suits a registry of a few thousand entries.
    """
    doc = spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", True).json(path)
    entries = doc.select(F.explode("result").alias("entry_key", "entry"))
    return entries.select("entry_key", *[F.col(f"entry.{name}").alias(name) for name in ENTRY_FIELDS])


def scam_id(c) -> F.Column:
    """The id text as a 64-bit integer when it is all digits, else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^[0-9]+$"), col.try_cast("bigint"))


def recode_category(c) -> F.Column:
    """Exactly the legacy spelling becomes the current one; all else unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == LEGACY_CATEGORY, F.lit(CURRENT_CATEGORY)).otherwise(col)


def flatten_scams(entries: DataFrame) -> DataFrame:
    """One row per registry entry and listed address.

    An entry with an empty or null list yields no row; an address listed twice
    yields two rows.  ``category`` is recoded, a null ``subcategory`` becomes
    the empty string, and everything else is copied as written.
    """
    exploded = entries.select("*", F.explode("addresses").alias("address"))
    return exploded.select(
        scam_id("id").alias("id"),
        "name",
        "url",
        "coin",
        recode_category("category").alias("category"),
        F.coalesce(F.col("subcategory"), F.lit("")).alias("subcategory"),
        "address",
        "status",
    )


def scam_rows(entries: DataFrame) -> DataFrame:
    """Flattened rows that carry a usable (integer) scam id."""
    return flatten_scams(entries).where(F.col("id").isNotNull())


# How flat scam files are written and read.  Quotes inside quoted cells are doubled, and
# only a line feed outside quotes ends a record.
FLAT_CSV = {
    "header": False, "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_flat_scams_csv(flat: DataFrame, path: str) -> None:
    """Write flattened rows as headerless 8-field CSV, as the newest run below ``path``.

    Cells holding commas, quotes or line breaks are quoted, so names and URLs survive a
    round trip through ``read_flat_scams_csv``; so is an empty text, unlike a null.
    """
    flat.select(*FLAT_FIELDS).write.options(**FLAT_CSV).csv(new_run(path))


def _flat_cells(lines: DataFrame) -> DataFrame:
    return with_cells(lines).withColumn("_id", scam_id(F.get("_cells", 0)))


def _flat_columns() -> list[F.Column]:
    return [F.col("_id").alias("id"), *[unquote(F.get("_cells", i)).alias(name)
                                        for i, name in enumerate(FLAT_FIELDS) if i]]


def read_flat_scams_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat scam CSV folder, or what ``write_flat_scams_csv`` last wrote there.

    A quoted cell may hold line breaks, so each file is read by one task.  Records that
    don't have exactly 8 fields are left out, so no cell moves to another column.  An
    empty subcategory comes back as the empty string, as ``flatten_scams`` writes it.
    """
    malformed = "malformed record"
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (*FLAT_FIELDS, malformed)])
    # An absent value gets a mark that tells it from an empty text.
    rows = spark.read.schema(schema).options(**FLAT_CSV, multiLine=True, emptyValue="", nullValue="\0", columnPruning=False,
                                             columnNameOfCorruptRecord=malformed).csv(latest_run(spark, path))
    # Spark doesn't filter by the malformed record alone, so the condition names a field, too.
    whole = F.col(f"`{malformed}`").isNull() & (F.coalesce(F.length("address"), F.lit(0)) >= 0)
    return rows.where(whole).select(scam_id("id").alias("id"), *FLAT_FIELDS[1:]).withColumn(
        "subcategory", F.coalesce("subcategory", F.lit("")))


def parse_scam_lines(lines: DataFrame) -> DataFrame:
    """Typed records of a flat scam file, from its numbered lines: exactly 8 fields, the first an integer."""
    record = (F.size("_cells") == len(FLAT_FIELDS)) & F.col("_id").isNotNull()
    return _flat_cells(lines).where(record).select("src_file", "line_no", *_flat_columns())


def rejected_scam_lines(lines: DataFrame) -> DataFrame:
    """Lines that ``parse_scam_lines`` leaves out, with the reason."""
    width = F.size("_cells")
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), "blank")
        .when(width < len(FLAT_FIELDS), "too_few_fields")
        .when(width > len(FLAT_FIELDS), "too_many_fields")
        .when(F.col("_id").isNull(), "id_not_integer")
    )
    return _flat_cells(lines).select("src_file", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
