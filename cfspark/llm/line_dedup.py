"""Removal of lines that many documents share: menus, footers, legal notes.

Most lines occur once, and only the others need exact treatment.  So a first
pass reads nothing but line hashes.  They are dealt out by ranges of the hash,
and each range goes through two Bloom filters: one holds the lines seen once, the
other those that were in the first already.  The parts of the second filter
form one filter of bounded size, which every task gets.  Lines that it lacks are
kept where they are.  Only suspected repeats are shuffled, to be counted exactly
and to choose the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.storage import read_documents, sent_if_small, stored, texts_of
from cfspark.llm.word_hash import IS_SPACE, Texts, join_spans, mix64, seeded_odd, span_hashes, text_chunks

#: Lines of at least this many characters in at least this many documents are dropped from all but one.
MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3

#: Hashes that go through one pair of filters, and the places of a filter per hash.
RANGE_LINES = 1 << 19
PLACES_PER_LINE = 16
#: The filter of repeated lines takes at most this many bytes, whatever the size of the corpus.
#: A fuller filter lets more lines through to the exact count, which changes no result.
REPEATS_BYTES = 1 << 25
#: Line hashes to drop that are sent to every task; beyond it the documents are shuffled to them.
SENT_HASHES = 4_000_000


@dataclass
class Lines:
    """The lines of consecutive texts: spans of bytes, the text of each line and its key.

    The key is the hash of the line without white space at both ends and with
    A-Z lower-cased; ``long`` marks the lines that can be dropped at all.
    """

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    key_starts: np.ndarray
    key_ends: np.ndarray
    keys: np.ndarray
    long: np.ndarray


def split_lines(texts: Texts, min_characters: int) -> Lines:
    """All lines of the texts; an empty text has one empty line."""
    data, bounds = texts.data, texts.bounds
    breaks = np.flatnonzero(data == ord("\n"))
    n_lines = np.diff(np.searchsorted(breaks, bounds)) + 1
    text = np.repeat(np.arange(len(texts)), n_lines)
    last = np.cumsum(n_lines) - 1
    leads, trails = np.ones(len(text), dtype=bool), np.ones(len(text), dtype=bool)
    leads[last - n_lines + 1], trails[last] = False, False
    starts, ends = bounds[text], bounds[text + 1]
    starts[leads], ends[trails] = breaks + 1, breaks

    solid = ~IS_SPACE[data]
    places = np.flatnonzero(solid)
    before = np.concatenate(([0], np.cumsum(solid)))
    filled = before[ends] > before[starts]
    key_starts, key_ends = starts.copy(), starts.copy()
    key_starts[filled] = places[before[starts[filled]]]
    key_ends[filled] = places[before[ends[filled]] - 1] + 1
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return Lines(
        starts,
        ends,
        text,
        key_starts,
        key_ends,
        span_hashes(texts, key_starts, key_ends, fold_case=True),
        characters[key_ends] - characters[key_starts] >= min_characters,
    )


def _once_per_text(lines: Lines, wanted: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Places of the wanted lines, each key once per text."""
    at = np.flatnonzero(wanted)
    _, first = np.unique(mix64(lines.keys[at] + salt[lines.text[at]]), return_index=True)
    return at[first]


def _hash_batches(batches: Iterator[pa.RecordBatch], min_characters: int) -> Iterator[pa.RecordBatch]:
    """Keys of long lines, at most twice per batch: that is enough to tell repeats."""
    for batch in batches:
        found = [np.zeros(0, dtype=np.uint64)]
        for texts in text_chunks(batch.column(1)):
            lines = split_lines(texts, min_characters)
            found.append(lines.keys[_once_per_text(lines, lines.long, seeded_odd(13, len(texts)))])
        keys, counts = np.unique(np.concatenate(found), return_counts=True)
        keys = np.repeat(keys, np.minimum(counts, 2))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["line"])


@dataclass
class RepeatFilter:
    """A Bloom filter over hashes, in as many equal parts as the hashes have ranges."""

    range_bits: int
    part_bits: int

    @classmethod
    def for_lines(cls, n_lines: int) -> RepeatFilter:
        """Parts for ``n_lines`` hashes; each part has 8 bits or more."""
        range_bits = max((max(n_lines, 1) - 1) // RANGE_LINES, 0).bit_length()
        part_bits = min((8 * REPEATS_BYTES).bit_length() - 1 - range_bits, (4 * RANGE_LINES).bit_length() - 1)
        return cls(range_bits, max(part_bits, 3))

    def ranges(self, hashes: np.ndarray) -> np.ndarray:
        """The range of each hash: its highest bits."""
        return (hashes >> np.uint64(63 - self.range_bits) >> np.uint64(1)).astype(np.int64)

    def places(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Two places in the part of the hash's range."""
        return _places(hashes, self.part_bits)


def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    mixed = mix64(hashes ^ np.uint64(0x5BD1E9955BD1E995))
    mask = np.uint64((1 << bits) - 1)
    return [(mixed & mask).astype(np.int64), (mixed >> np.uint64(32) & mask).astype(np.int64)]


def _repeated_in_range(group: pa.Table, layout: RepeatFilter) -> pa.Table:
    """Pass one range of hashes through the filters; return the part of the lines seen twice.

    Both filters are filled at once: a place hit once belongs to the first, a
    place hit again to both.  A repeated line has only places of the second.
    """
    hashes = group.column("line").to_numpy().view(np.uint64)
    bits = (PLACES_PER_LINE * RANGE_LINES).bit_length() - 1
    seen_twice = np.ones(len(hashes), dtype=bool)
    for places in _places(hashes, bits):
        seen_twice &= np.bincount(places, minlength=1 << bits)[places] > 1
    part = np.zeros(1 << layout.part_bits, dtype=bool)
    for places in layout.places(hashes[seen_twice]):
        part[places] = True
    return pa.table({"range": group.column("range")[:1], "part": pa.array([np.packbits(part).tobytes()])})


def repeated_line_filter(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> tuple[RepeatFilter, np.ndarray]:
    """The filter of lines that two or more documents may hold, as (layout, packed bits)."""
    hashed = stored(docs.mapInArrow(lambda batches: _hash_batches(batches, min_characters), "line long"), "line-hashes")
    layout = RepeatFilter.for_lines(hashed.count())
    of_range = F.shiftrightunsigned("line", 64 - layout.range_bits) if layout.range_bits else F.lit(0).cast("long")
    parts = (
        hashed.withColumn("range", of_range)
        .groupBy("range")
        .applyInArrow(lambda group: _repeated_in_range(group, layout), "range long, part binary")
        .toArrow()
    )
    bits = np.zeros((1 << layout.range_bits, 1 << (layout.part_bits - 3)), dtype=np.uint8)
    for place, part in zip(parts.column("range").to_pylist(), parts.column("part").to_pylist()):
        bits[place] = np.frombuffer(part, dtype=np.uint8)
    return layout, bits


def _suspect_batches(batches: Iterator[pa.RecordBatch], min_characters: int, shared) -> Iterator[pa.RecordBatch]:
    """The lines that the filter holds: (doc_id, line, key), each key once per document."""
    layout, bits = shared.value
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            lines = split_lines(texts, min_characters)
            suspected, ranges = lines.long.copy(), layout.ranges(lines.keys)
            for places in layout.places(lines.keys):
                suspected &= (bits[ranges, places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
            at = _once_per_text(lines, suspected, seeded_odd(13, len(texts)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(texts.first + lines.text[at])),
                    pa.array(lines.keys[at].view(np.int64)),
                    join_spans(texts, lines.key_starts[at], lines.key_ends[at], fold_case=True),
                ],
                names=["doc_id", "line", "key"],
            )


def lines_to_drop(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS
) -> DataFrame:
    """Per document the hashes of the lines that it loses: (doc_id, lines).

    Suspected lines are told apart by the SHA-256 of their text.  A line in a
    third of all documents is no hot key: its documents are made distinct
    before they are counted per line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, min_characters))
    suspects = docs.mapInArrow(
        lambda batches: _suspect_batches(batches, min_characters, shared), "doc_id long, line long, key string"
    ).select("doc_id", "line", F.sha2("key", 256).alias("key"))
    suspects = stored(suspects, "suspected-lines")
    repeated = (
        suspects.groupBy("key", "doc_id")
        .agg(F.lit(1).alias("one"))
        .groupBy("key")
        .agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_documents") >= min_documents)
        .select("key", "keeper")
    )
    return (
        suspects.join(sent_if_small(stored(repeated, "repeated-lines")), "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )


def _rebuild_batches(batches: Iterator[pa.RecordBatch], min_characters: int) -> Iterator[pa.RecordBatch]:
    """Texts without the lines that they lose."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            lines = split_lines(texts, min_characters)
            lost = batch.column(2).slice(texts.first, len(texts))
            salt = seeded_odd(13, len(texts))
            owners = np.repeat(np.arange(len(texts)), lost.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            lost = mix64(lost.flatten().to_numpy().view(np.uint64) + salt[owners])
            dropped = lines.long & np.isin(mix64(lines.keys + salt[lines.text]), lost)
            kept = np.flatnonzero(~dropped)
            text = lines.text[kept]
            # Each kept line but a text's first one brings the line break before it.
            follows = np.concatenate(([False], text[1:] == text[:-1]))[: len(text)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, len(texts)),
                    join_spans(
                        texts, lines.starts[kept] - follows, lines.ends[kept], np.searchsorted(text, np.arange(len(texts) + 1))
                    ),
                    pa.array(np.bincount(lines.text, minlength=len(texts))),
                    pa.array(np.bincount(lines.text[dropped], minlength=len(texts))),
                ],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_characters: int = MIN_CHARACTERS
) -> DataFrame:
    """Drop lines that ``min_documents`` or more documents hold from all but the one with the largest id.

    Lines end at ``\\n`` and are compared without white space at both ends and
    with A-Z lower-cased; shorter ones than ``min_characters`` always stay.
    Returns ``doc_id``, ``text`` (the lines that stay), ``n_lines`` (before
    dropping) and ``n_dropped``, one row per row of ``docs``.  A null or empty
    text is one empty line.  Rows that share an id count as one document, and
    so do all rows without one, which never keep a line that others hold too.
    Other columns are ignored; an empty table gives no rows.
    """
    docs = texts_of(docs)
    drops = stored(lines_to_drop(docs, min_documents, min_characters), "lines-to-drop")
    drops = drops.withColumnRenamed("doc_id", "loser")
    size = drops.agg(F.sum(F.size("lines") + 4)).first()[0] or 0
    if size <= SENT_HASHES:
        drops = F.broadcast(drops)
    return (
        docs.join(drops, docs["doc_id"].eqNullSafe(drops["loser"]), "left")
        .select("doc_id", "text", "lines")
        .mapInArrow(
            lambda batches: _rebuild_batches(batches, min_characters), "doc_id long, text string, n_lines long, n_dropped long"
        )
    )


def document_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every text of the ``documents`` table."""
    kept = drop_shared_lines(read_documents(spark, tables_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result for tables without null or repeated ids.
DOCUMENT_LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
  SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT k.*, s.key IS NOT NULL AND doc_id <> keeper AS dropped FROM keyed k LEFT JOIN shared s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
