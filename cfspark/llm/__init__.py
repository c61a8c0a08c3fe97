"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame, and a
query function of ``(spark, tables_dir)`` that applies it to the whole
``documents`` table.  The rest of the library does not depend on this package.
"""
