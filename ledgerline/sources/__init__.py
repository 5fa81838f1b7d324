"""Readers and writers.

* :mod:`tables`     -- Parquet source tables by name, with file positions.
* :mod:`delimited`  -- CSV sheets with quoted multi-line fields.
* :mod:`documents`  -- JSON array documents and JSON Lines.
* :mod:`workbooks`  -- Excel ``.xlsx`` workbooks decoded on the executors.
* :mod:`catalog`    -- catalog databases and tables: create, replace, append,
  read back, and year-partitioned folders.
"""
