"""Sources: raw CSV export files become numbered line tables, and storage
options map to session settings.  File contents are made up for the tests."""

from __future__ import annotations

import os

from ledgerlens.sources.exports import parse_transactions
from ledgerlens.sources.lines import read_export_files
from ledgerlens.sources.storage import s3a_options
from ledgerlens.sources.exports import TRANSACTION_FIELDS


def test_raw_export_files_keep_line_numbers(spark, scratch):
    root = os.path.join(scratch, "transactions")
    for month, rows in (("2018-01", ["0xa1", "0xa2"]), ("2018-02", ["0xb1"])):
        folder = os.path.join(root, f"export_month={month}")
        os.makedirs(folder)
        body = [",".join(TRANSACTION_FIELDS), ""]
        for h in rows:
            cells = [""] * len(TRANSACTION_FIELDS)
            cells[0], cells[11] = h, "1514764800"
            body.append(",".join(cells))
        with open(os.path.join(folder, "part-00000.csv"), "w") as f:
            f.write("\n".join(body) + "\n")
    lines = read_export_files(spark, root, base=scratch)
    got = sorted((r.src_file, r.line_no, r.line[:4]) for r in lines.collect())
    assert got == [
        ("transactions/export_month=2018-01/part-00000.csv", 1, "hash"),
        ("transactions/export_month=2018-01/part-00000.csv", 2, ""),
        ("transactions/export_month=2018-01/part-00000.csv", 3, "0xa1"),
        ("transactions/export_month=2018-01/part-00000.csv", 4, "0xa2"),
        ("transactions/export_month=2018-02/part-00000.csv", 1, "hash"),
        ("transactions/export_month=2018-02/part-00000.csv", 2, ""),
        ("transactions/export_month=2018-02/part-00000.csv", 3, "0xb1"),
    ]
    assert sorted(r.hash for r in parse_transactions(lines).collect()) == ["0xa1", "0xa2", "0xb1"]


def test_s3a_options():
    # Made-up endpoint and keys for the test.
    opts = s3a_options("storage.example:9000", "KEY", "SECRET", tls=False)
    assert opts["spark.hadoop.fs.s3a.endpoint"] == "storage.example:9000"
    assert opts["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert opts["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert s3a_options("e")["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"


def test_readers_from_raw_csv_and_month_keys(spark, scratch):
    import datetime as dt

    from ledgerlens.functions import month_key, parse_month_key
    from ledgerlens.operators.activity import monthly_transaction_count, series_years
    from ledgerlens.sources.readers import read_contracts, read_transactions

    root = os.path.join(scratch, "contracts", "export_month=2018-01")
    os.makedirs(root)
    with open(os.path.join(root, "part-00000.csv"), "w") as f:
        f.write('address,bytecode,function_sighashes,is_erc20,is_erc721,block_number\n')
        f.write('0xc1,0x60,"0x01,0x02",true,false,5\n')
    assert [r.function_sighashes for r in read_contracts(spark, os.path.join(scratch, "contracts")).collect()] == [["0x01", "0x02"]]
    assert read_contracts(spark, os.path.join(scratch, "contracts"), quoted=False).count() == 0

    tx_root = os.path.join(scratch, "tx", "export_month=2017-12")
    os.makedirs(tx_root)
    cells = [""] * len(TRANSACTION_FIELDS)
    cells[0], cells[11] = "0x1", "1514764799"
    with open(os.path.join(tx_root, "part-00000.csv"), "w") as f:
        f.write(",".join(TRANSACTION_FIELDS) + "\n" + ",".join(cells) + "\n")
    counts = monthly_transaction_count(read_transactions(spark, os.path.join(scratch, "tx")))
    keyed = counts.select(month_key("month").alias("k")).select(parse_month_key("k").alias("m"))
    assert [r.m for r in keyed.collect()] == [dt.date(2017, 12, 1)]
    assert [r.year for r in series_years(counts).collect()] == [2017]
