"""Operators that prepare training data: crawl archives, near-duplicate
detection, packing, scoring, search, mixing, quality and licence checks.

Each module holds one operator with a general interface, and a job of the form
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
