"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.plans.workspace import fresh_dir
from cfspark.sources.tables import read_table


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage, pins the rows of steps that would differ when run
    twice, and lets Spark see the table's true size when it plans joins.  The
    folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: Column that tells rows apart whose ids repeat or are null.
ROW_KEY = "_row_key"


def with_row_keys(df: DataFrame) -> DataFrame:
    """``df`` with a different number in ``ROW_KEY`` for every row, stored so that the numbers stay."""
    return stored(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "rows")


def keeps_other_columns(stage):
    """Let a stage ``(spark, docs, tables_dir)`` return extra columns of ``docs`` unchanged, whatever their names.

    While the stage works they lie together in one struct, where no name can
    clash with a column that the stage adds.
    """

    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = [name for name in docs.columns if name not in DOCUMENT_COLUMNS]
        if not others:
            return stage(spark, docs, tables_dir)
        packed = docs.select(*(name for name in docs.columns if name not in others), F.struct(*others).alias("_others"))
        kept = stage(spark, packed, tables_dir)
        return kept.select(*(F.col("_others")[name].alias(name) if name in others else name for name in docs.columns))

    return run


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, typed, whatever else the table carries."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def sent_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    For tables of an id or two per row that are cheap to compute: the rows are
    counted first, and beyond the bound Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
