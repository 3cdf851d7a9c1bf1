"""Operators that prepare large text corpora for training language models.

Each module holds one operator with a general interface (any column names, any
parameters) and a thin job ``(spark, data_dir) -> DataFrame`` that applies it to a
whole table."""
