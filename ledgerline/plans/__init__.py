"""Retail jobs composed from the operators.

* :mod:`retail`   -- cleaning orders, products and customers; dimensions; the
  order-level star join; profit aggregates and the four dashboard reports.
* :mod:`lines`    -- the line-level star join and the analytics built on it.
* :mod:`quality`  -- profiling, validation and audit reports on raw inputs.
* :mod:`feeds`    -- the nested batch feed and the order message payloads.
* :mod:`loads`    -- incremental and upsert loading into stored tables.
* :mod:`stages`   -- the extract, curate and publish stages and a full run.
* :mod:`refresh`  -- the same tables brought up to date from new files.
* :mod:`repairs`  -- known faults of rejected order lines.
* :mod:`learning` -- customer segmentation, segment prediction and the margin
  model (Spark MLlib).
* :mod:`forecasts`, :mod:`levels` -- expected orders, and lasting changes of profit.
* :mod:`people`, :mod:`matching`, :mod:`reach` -- reports that count people, names
  alike in two sources, and distinct customers at every level.
* :mod:`order_documents` -- whole order documents, for fields added later.
"""
