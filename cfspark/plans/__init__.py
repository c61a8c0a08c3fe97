"""End-to-end jobs and table-level queries.

Each module offers

* ``run_*`` jobs that take input and output paths plus parameters, read with
  declared schemas and write their results, replacing earlier output; and
* query functions ``name(spark, tables_dir)`` that read the parquet tables of
  a folder and return the result as a lazy DataFrame;
* ``*_SQL`` constants: the same results stated in plain SQL over views named
  after the tables, used by the tests as independent oracles.
"""
