"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and
one job ``(spark, tables_dir) -> DataFrame`` that applies it to the whole
``documents`` table.
"""
