"""Token-id files: tokenised documents, entropy-coded in id order.

A folder of files holds *segments* of whole documents in ascending ``doc_id``
order.  A segment is a Parquet row with its documents' ids and lengths, one
frequency table, and the blocks of :mod:`cfspark.llm.rans` that the table
encodes.  Every segment can be read alone, on any executor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cfspark.llm import rans
from cfspark.llm.storage import read_documents, stored, texts_of
from cfspark.llm.tokens import default_tokenizer, token_ids
from cfspark.llm.word_hash import text_chunks

#: Id appended to every document.
END_ID = 2
#: Documents are gathered into a segment until it has this many tokens.
SEGMENT_TOKENS = 1 << 22

SEGMENT_SCHEMA = (
    "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<long>, frequencies array<int>, "
    "blocks array<struct<n_tokens:int,states:binary,places:array<int>,words:binary,checksum:long>>"
)
_BLOCK_TYPE = pa.struct(
    [
        ("n_tokens", pa.int32()),
        ("states", pa.binary()),
        ("places", pa.list_(pa.int32())),
        ("words", pa.binary()),
        ("checksum", pa.int64()),
    ]
)


def _segment(number: int, doc_ids: list, ids: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    table = rans.frequency_table(ids)
    blocks = [
        vars(rans.encode_block(ids[at : at + rans.BLOCK_TOKENS], table)) for at in range(0, len(ids), rans.BLOCK_TOKENS)
    ]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([TaskContext.get().partitionId()], type=pa.int32()),
            pa.array([number], type=pa.int32()),
            pa.array([len(ids)], type=pa.int64()),
            pa.array([doc_ids], type=pa.list_(pa.int64())),
            pa.array([lengths], type=pa.list_(pa.int64())),
            pa.array([table.astype(np.int32)], type=pa.list_(pa.int32())),
            pa.array([blocks], type=pa.list_(_BLOCK_TYPE)),
        ],
        names=["part", "segment", "n_tokens", "doc_ids", "lengths", "frequencies", "blocks"],
    )


def write_token_files(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every text, append the end id and write the ids in ascending ``doc_id`` order.

    Returns the written segments.  A null text is empty and gives the end id
    alone; rows with a null id come first, and rows that share an id stand in
    the order of their texts.  An empty table gives no segments.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer_path)
        number, doc_ids, ids, lengths = 0, [], [], []
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                found, bounds = encoder.encode(texts)
                ids.append(np.insert(found, bounds[1:], END_ID))
                lengths.append(np.diff(bounds) + 1)
                doc_ids += batch.column(0).slice(texts.first, len(texts)).to_pylist()
                if sum(map(len, ids)) >= SEGMENT_TOKENS:
                    yield _segment(number, doc_ids, np.concatenate(ids), np.concatenate(lengths))
                    number, doc_ids, ids, lengths = number + 1, [], [], []
        if doc_ids:
            yield _segment(number, doc_ids, np.concatenate(ids), np.concatenate(lengths))

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(encode, SEGMENT_SCHEMA), "token-files")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, segment, _, doc_ids, lengths, frequencies, blocks = (c[row] for c in batch.columns)
            table = frequencies.values.to_numpy().astype(np.uint32)
            owners = rans.slot_ids(table)
            ids = np.concatenate([rans.decode_block(rans.Block(**b.as_py()), table, owners) for b in blocks])
            sizes = lengths.values.to_numpy()
            ends = np.cumsum(sizes)
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(sizes), part.as_py(), dtype=np.int32)),
                    pa.array(np.full(len(sizes), segment.as_py(), dtype=np.int32)),
                    doc_ids.values,
                    pa.array(ends - sizes),
                    pa.array(sizes),
                    pa.array(sums, type=pa.int64()),
                ],
                names=["part", "segment", "doc_id", "place", "n_tokens", "ids_crc32"],
            )


def read_token_files(segments: DataFrame) -> DataFrame:
    """Decode token files into one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian
    unsigned 32-bit integers.
    """
    all_before = (Window.unboundedPreceding, -1)
    sizes = segments.select("part", "segment", F.col("n_tokens").alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(*all_before)), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("size").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*all_before)), F.lit(0))
    starts = sizes.select("part", "segment", inside.alias("segment_start")).join(parts, "part")
    decoded = segments.mapInArrow(
        _decode_batches, "part int, segment int, doc_id long, place long, n_tokens long, ids_crc32 long"
    )
    start = F.col("part_start") + F.col("segment_start") + F.col("place")
    return decoded.join(starts, ["part", "segment"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read them back."""
    return write_and_read_tokens(spark, read_documents(spark, tables_dir), tables_dir)


def write_and_read_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write ``docs`` as token files and return what the files hold for each document."""
    return read_token_files(write_token_files(docs, default_tokenizer("word_bpe_49k.json")))
