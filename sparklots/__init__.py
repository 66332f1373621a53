"""sparklots: tax-lot matching and capital-gains reporting on Apache Spark.

The package turns share-trade histories of many brokerage accounts into
highest-in, first-out (HIFO) lot allocations and yearly profit-and-loss
reports. Every operator is a function from DataFrames to DataFrames, keyed
by ``(account_id, code)`` so that Spark can spread the work over a cluster.

Layout:

* ``functions``  column expressions (dates, tax years, money, text parsing)
* ``sources``    readers and writers of the trade store and the raw files
* ``operators``  relational building blocks (current trades, matching, pricing,
                 lots, quality checks, dimensions)
* ``plans``      complete jobs of the form ``job(spark, root) -> DataFrame``
* ``streaming``  Structured Streaming versions of the loaders and matchers
"""

from sparklots.rules import Rules, DEFAULT_RULES, STRICT_RULES

__all__ = ["Rules", "DEFAULT_RULES", "STRICT_RULES"]
