"""ledgerline: retail order, product and customer data as Spark jobs.

The package turns messy retail deliveries (order lines from JSON landing
files, nested order batches, JSON order messages, a product CSV sheet and a
customer workbook) into clean, de-duplicated tables and exact profit reports.

Layout:

* ``functions``  -- column expressions: numeral, date, name and phone cleaners.
* ``operators``  -- table-to-table building blocks that know no retail names:
  header tidying, trimming, flattening, de-duplication, profiling, sketches.
* ``sources``    -- readers and writers: Parquet, CSV, JSON, Excel workbooks,
  catalog tables.
* ``plans``      -- the retail jobs built from the operators: cleaning, the
  star join, profit reports, data-quality checks and the three stages.
* ``streaming``  -- Structured Streaming jobs over the order message topic and
  the landing folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
