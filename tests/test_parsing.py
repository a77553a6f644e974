"""Reading rules for export lines: record detection, quote-aware splitting
and cell typing, on small lines that include the odd cases."""

from __future__ import annotations

from decimal import Decimal

from builders import contract_lines, lines_df, tx_lines
from ledgerlens.sources.exports import (
    CONTRACTS,
    TRANSACTIONS,
    classify_lines,
    parse_contracts,
    parse_transactions,
)

HEADER = ",".join(TRANSACTIONS.fields)


def _line(**cells):
    base = {f: "" for f in TRANSACTIONS.fields}
    base.update({k: str(v) for k, v in cells.items()})
    return ",".join(base[f] for f in TRANSACTIONS.fields)


def test_reasons(spark):
    good = _line(hash="0xaa", block_timestamp=1514764800)
    df = lines_df(spark, [HEADER, good, "", "   ", good + ",", "0xaa,1,2", good, HEADER])
    reasons = [r.reason for r in classify_lines(df, TRANSACTIONS).orderBy("line_no").collect()]
    assert reasons == [
        "header", None, "blank", "blank", "too_many_fields", "too_few_fields", None, "header"]


def test_integer_rule_and_nulls(spark):
    cases = {
        "5": Decimal(5), "5.0": Decimal(5), "5.": Decimal(5), "1.5": None, "-1": None,
        "1e18": None, "abc": None, "": None, "nan": None, "9" * 39: None,
        "123456789012345678901234567": Decimal("123456789012345678901234567"),
    }
    recs = [_line(hash=f"0x{i}", value=v, block_timestamp="1514764800.0") for i, v in enumerate(cases)]
    tx = parse_transactions(lines_df(spark, [HEADER, *recs]))
    got = {r.hash: (r.value, r.block_timestamp) for r in tx.collect()}
    for i, want in enumerate(cases.values()):
        assert got[f"0x{i}"] == (want, 1514764800)


def test_timestamp_beyond_year_9999_has_no_month(spark):
    tx = parse_transactions(tx_lines(spark, [
        dict(hash="0x1", block_timestamp=253402300799),
        dict(hash="0x2", block_timestamp=253402300800),
    ]))
    months = {r.hash: r.month for r in tx.collect()}
    assert months["0x1"] is not None and months["0x2"] is None


def test_quoted_signature_list_is_one_cell(spark):
    df = contract_lines(spark, [], extra=[
        '0xc1,0x6080,"0x01,0x02",TRUE,false,46000',
        "0xc2,0x6080,0x03,,maybe,46001",
        "0xc3,0x6080,,true,false,",
        '0xc4,0x6080,"0x01,0x02",true,false,46000,extra',
    ])
    got = {r.address: r for r in parse_contracts(df).collect()}
    assert set(got) == {"0xc1", "0xc2", "0xc3"}
    assert got["0xc1"].function_sighashes == ["0x01", "0x02"]
    assert (got["0xc1"].is_erc20, got["0xc1"].is_erc721) == (True, False)
    assert got["0xc2"].function_sighashes == ["0x03"] and got["0xc2"].is_erc20 is None
    assert got["0xc2"].is_erc721 is None
    assert got["0xc3"].function_sighashes == [] and got["0xc3"].block_number is None
    reasons = [r.reason for r in classify_lines(df, CONTRACTS).orderBy("line_no").collect()]
    assert reasons == ["header", None, None, None, "too_many_fields"]


def test_empty_recipient_never_matches(spark):
    tx = parse_transactions(tx_lines(spark, [dict(hash="0x1", to_address="", value=1, block_timestamp=1)]))
    assert tx.collect()[0].to_address is None


def test_naive_split_drops_quoted_lists(spark):
    df = contract_lines(spark, [], extra=['0xc1,0x6080,"0x01,0x02",true,false,46000', "0xc2,0x6080,0x03,true,false,1"])
    assert {r.address for r in parse_contracts(df, quoted=False).collect()} == {"0xc2"}
    reasons = [r.reason for r in classify_lines(df, CONTRACTS, quoted=False).orderBy("line_no").collect()]
    assert reasons == ["header", "too_many_fields", None]


def test_month_labels(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerlens.functions import month_key, month_label

    row = spark.createDataFrame([(dt.date(2018, 1, 1),)], "m date").select(
        month_label("m").alias("a"), month_label("m", "-").alias("b"), month_key("m").alias("c"),
        F.lit(1).alias("d"),
    ).collect()[0]
    assert (row.a, row.b, row.c) == ("Jan 2018", "Jan-2018", "01/2018")
