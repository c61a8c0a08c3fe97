"""Token counts through a cache of content digests.

The cache is a Parquet table of (tokenizer_digest, content_digest, n_tokens).
Documents are joined with it by digest; of the contents it lacks, one document
each is encoded, and the new counts are appended.  A later run over the same
corpus, or one with more copies, encodes only what is new.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cfspark.llm.storage import read_documents, stored, texts_of
from cfspark.llm.tokens import count_tokens, default_tokenizer
from cfspark.plans.workspace import fresh_dir

#: Documents with more tokens than this are marked.
TOKEN_LIMIT = 2048
CACHE_SCHEMA = StructType(
    [
        StructField("tokenizer_digest", StringType()),
        StructField("content_digest", StringType()),
        StructField("n_tokens", LongType()),
    ]
)


def tokenizer_digest(path: str) -> str:
    """SHA-256 of a tokenizer file: another version of the file shares no counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _folds_space(path: str) -> bool:
    """Whether the tokenizer file itself turns every run of white space into one space."""
    if not path.endswith(".json"):
        return False
    with open(path, encoding="utf-8") as file:
        normalizer = json.load(file).get("normalizer") or {}
    fold = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    return fold in normalizer.get("normalizers", [normalizer])


def token_counts(docs: DataFrame, tokenizer_path: str, cache_dir: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every document, encoding only contents that the cache lacks.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``,
    one row per row of ``docs``.  Content is normalised before its digest is
    taken: a null text is empty, and white-space runs become one space where
    the tokenizer does so too.  Null and repeated ids are kept as they are, and
    other columns are ignored.  ``cache_dir`` is created at the first run and
    grows by one row for each new content.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    content = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ") if _folds_space(tokenizer_path) else text
    digested = texts_of(docs).select("doc_id", text.alias("text"), F.sha2(content, 256).alias("content_digest"))
    digests = stored(digested.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content_digest"), "digests")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer_digest") == version)
    misses = (
        digests.groupBy("content_digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(known.select("content_digest"), "content_digest", "left_anti")
        .withColumnRenamed("content_digest", "missing")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array(count_tokens(batch.column(1), tokenizer_path))
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["content_digest", "n_tokens"])

    same_document = digested["doc_id"].eqNullSafe(misses["doc_id"]) & (F.col("content_digest") == F.col("missing"))
    new_counts = (
        digested.join(misses.hint("shuffle_hash"), same_document, "left_semi")
        .select("content_digest", "text")
        .mapInArrow(encode, "content_digest string, n_tokens long")
        .groupBy("content_digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    new_counts.select(F.lit(version).alias("tokenizer_digest"), "content_digest", "n_tokens").write.mode("append").parquet(
        cache_dir
    )

    # Runs that share a cache at the same time can each add the same content.
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer_digest") == version)
    counts = counts.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counts, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, starting from an empty cache."""
    path = default_tokenizer("word_bpe_49k.json")
    return token_counts(read_documents(spark, tables_dir), path, fresh_dir(spark, "token-counts"))
