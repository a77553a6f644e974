"""Ledger analytics on Spark.

Reads raw exports of a public ledger (transactions, blocks, smart contracts)
and a registry of reported scams, and answers questions about activity,
value, gas, mining and scam revenue with DataFrame jobs that scale out.

Layout:

* ``ledgerlens.sources``   -- parse export lines and the scam registry; sinks.
* ``ledgerlens.functions`` -- column expressions (integer rule, UTC months, labels).
* ``ledgerlens.operators`` -- DataFrame -> DataFrame analyses.
* ``ledgerlens.plans``     -- ready-to-run jobs ``(spark, tables_dir) -> DataFrame``.
* ``ledgerlens.streaming`` -- the same results kept current from a stream of lines.
"""

__version__ = "0.1.0"
