"""A pipeline that turns a raw document table into a mixed, tokenised corpus.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept.  ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cfspark.llm.benchmark_leaks import drop_leaked
from cfspark.llm.near_duplicates import drop_near_duplicates
from cfspark.llm.quality_rules import drop_low_quality
from cfspark.llm.source_mix import mix_documents
from cfspark.llm.storage import read_documents, stored
from cfspark.llm.token_files import write_and_read_tokens

STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("source mixing", mix_documents),
    ("token files", write_and_read_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token files' index."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
