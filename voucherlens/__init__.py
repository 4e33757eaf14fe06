"""Loyalty voucher analytics on Spark.

Loads the daily loyalty extracts, stages them with typed dates, builds the
voucher sales performance fact (each redeemed voucher followed to the purchase
it was spent on, with the purchase's sales and cost split across the vouchers
by discount weight), checks the fact and publishes a text report.

Sub-packages:

* ``functions``  -- column expressions (strict dates, trimming, money rounding, cell text)
* ``operators``  -- generic, skew-aware DataFrame operators (latest version, group totals,
  allocation, checked broadcast, data checks)
* ``sources``    -- raw tables, CSV extracts, full-refresh loads, views and the report sink
* ``plans``      -- the staging models, the fact, checks, audits and reports
* ``streaming``  -- Structured Streaming jobs over the sale and redemption extracts
* ``jobs``       -- one entry point per job, taking a SparkSession and a raw-table folder
"""

__version__ = "0.1.0"
