"""Benchmark items that appear in documents, whole or in part, exactly or with a few edits.

An item of ``m`` bytes that occurs with at most ``e`` edits still shares
``m - Q + 1 - Q * e`` of its runs of ``Q`` bytes with the document, and all of
them lie on neighbouring diagonals (place in the document minus place in the
item).  So shared runs are counted in overlapping bands of diagonals, bands
that reach the bound are kept, and a banded alignment counts their edits.  Where
an item is not found whole, the same is done for its windows of
``WINDOW_WORDS`` words, one from each word on.

A-Z count as a-z and every white-space character as a space.  The benchmark is
searched for in blocks of bounded size, each of them against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.storage import keeps_other_columns, read_documents, sent_if_small, stored, texts_of
from cfspark.llm.word_hash import Texts, span_hashes, text_chunks
from cfspark.sources.tables import read_table

#: Length of the shared runs, in bytes.
Q = 12
#: Edits allowed per 100 bytes of an item.
EDIT_PERCENT = 6
#: Words of the shortest quote that counts, unless the whole item is shorter.
WINDOW_WORDS = 13
#: Bytes of benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[9:14] = 32
_FILTER_BITS = 22


def _run_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of Q bytes inside the texts, and where they start."""
    inside = np.ones(max(len(data) - Q + 1, 0), dtype=bool)
    for back in range(1, Q):
        ends = bounds[1:-1] - back
        inside[ends[(ends >= 0) & (ends < len(inside))]] = False
    starts = np.flatnonzero(inside)
    return span_hashes(Texts(0, data, bounds), starts, starts + Q), starts


def _needed(lengths: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    """Runs that an occurrence within the budget shares at least."""
    return np.maximum(lengths - Q + 1 - Q * budgets, 1)


class Windows:
    """The windows of one item: where they start and end, their edits allowed and runs needed."""

    def __init__(self, text: bytes):
        words = [m.span() for m in re.finditer(rb"[^ ]+", text)]
        self.starts = np.array([start for start, _ in words[: max(len(words) - WINDOW_WORDS + 1, 0)]], dtype=np.int64)
        self.ends = np.array([end for _, end in words[WINDOW_WORDS - 1 :]], dtype=np.int64)
        self.budgets = (self.ends - self.starts) * EDIT_PERCENT // 100
        self.needed = _needed(self.ends - self.starts, self.budgets)


@dataclass
class Items:
    """A block of benchmark items and an index of their runs."""

    ids: list
    texts: list[bytes]

    def __post_init__(self) -> None:
        self.budgets = np.array([len(t) * EDIT_PERCENT // 100 for t in self.texts])
        self.windows = [Windows(t) for t in self.texts]
        self.window_budgets = np.array([w.budgets.max(initial=0) for w in self.windows])
        self.window_needed = np.array([w.needed.min(initial=1 << 40) for w in self.windows])
        data = np.frombuffer(b"".join(self.texts), dtype=np.uint8)
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in self.texts])))
        hashes, starts = _run_hashes(data, bounds)
        order = np.argsort(hashes, kind="stable")
        item = np.searchsorted(bounds, starts[order], side="right") - 1
        self.item, self.place = item, starts[order] - bounds[item]
        self.hashes, first, self.counts = np.unique(hashes[order], return_index=True, return_counts=True)
        self.first = first
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every shared run: its place in ``data``, the item and the place in the item."""
        hashes, starts = _run_hashes(data, bounds)
        likely = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        hashes, starts = hashes[likely], starts[likely]
        found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        real = self.hashes[found] == hashes
        found, starts = found[real], starts[real]
        counts = self.counts[found]
        ends = np.cumsum(counts)
        entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[found] - (ends - counts), counts)
        return np.repeat(starts, counts), self.item[entry], self.place[entry]


def align(item: bytes, region: bytes, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn some part of ``region`` into ``item``, and where that part ends.

    None if it takes more than ``budget``.  The region holds the band of
    diagonals in question, so alignments are free to begin and end in it.
    """
    exact = region.find(item)
    if exact >= 0:
        return 0, exact + len(item)
    if len(region) + budget < len(item):
        return None
    text = np.frombuffer(region, dtype=np.uint8)
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    width = len(text) - len(item) + budget + 1
    for i, byte in enumerate(item, 1):
        low, high = max(0, i - budget - 1), min(len(text), i + width)
        new = np.full(len(text) + 1, budget + 1, dtype=np.int64)
        diagonal = row[low:high] + (text[low:high] != byte)
        new[low + 1 : high + 1] = np.minimum(diagonal, row[low + 1 : high + 1] + 1)
        if low == 0:
            new[0] = i
        span = slice(low, high + 1)
        new[span] = np.minimum.accumulate(new[span] - steps[span]) + steps[span]
        row = new
        if row.min() > budget:
            return None
    end = int(row.argmin())
    return int(row[end]), end


def _bands(text: np.ndarray, item: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group shared runs by text, item and band: the groups' keys, the runs in order, and the groups' bounds.

    Each diagonal counts for its own band and the one before, so bands of two strides overlap by half.
    """
    keys = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    new = np.ones(keys.shape[1], dtype=bool)
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    return keys[:, starts], order % max(len(text), 1), np.append(starts, keys.shape[1])


def _search_windows(
    items: Items, data: np.ndarray, bounds: np.ndarray, text: np.ndarray, diagonal: np.ndarray, item: np.ndarray, place: np.ndarray
) -> dict[tuple[int, int], tuple[int, int, float]]:
    """Items of which some windows occur: most edits of a window, end of the last one, share of the item."""
    stride = 2 * items.window_budgets[item] + 1
    keys, order, cuts = _bands(text, item, diagonal // stride)
    enough = np.flatnonzero(np.diff(cuts) >= items.window_needed[keys[1]])
    found: dict[tuple[int, int], dict[int, tuple[int, int]]] = {}
    for g in enough.tolist():
        t, k, b = keys[:, g].tolist()
        windows, size, reach = items.windows[k], len(items.texts[k]), int(items.window_budgets[k])
        places = np.unique(place[order[cuts[g] : cuts[g + 1]]])
        shared = np.searchsorted(places, windows.ends - Q, side="right") - np.searchsorted(places, windows.starts)
        low = b * (2 * reach + 1) - size
        for w in np.flatnonzero(shared >= windows.needed).tolist():
            start, end = int(windows.starts[w]), int(windows.ends[w])
            begin = max(low + start - reach, int(bounds[t]))
            stop = min(low + 2 * (2 * reach + 1) + end + reach, int(bounds[t + 1]))
            aligned = align(items.texts[k][start:end], data[begin:stop].tobytes(), int(windows.budgets[w]))
            if aligned:
                occurrence = (aligned[0], begin - int(bounds[t]) + aligned[1])
                known = found.setdefault((t, k), {})
                known[w] = min(known.get(w, occurrence), occurrence)
    parts = {}
    for (t, k), known in found.items():
        covered = np.zeros(len(items.texts[k]), dtype=bool)
        for w in known:
            covered[items.windows[k].starts[w] : items.windows[k].ends[w]] = True
        parts[t, k] = (max(e for e, _ in known.values()), max(end for _, end in known.values()), float(covered.mean()))
    return parts


def _search(items: Items, data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int, float]]:
    """Best occurrence (edits, end in the text, share of the item) for each (text, item) that has one."""
    at, item, place = items.hits(data, bounds)
    text = np.searchsorted(bounds, at, side="right") - 1
    budget = items.budgets[item]
    stride = 2 * budget + 1
    lengths = np.array([len(t) for t in items.texts])[item]
    diagonal = at - place + lengths
    best: dict[tuple[int, int], tuple[int, int, float]] = {}
    keys, _, cuts = _bands(text, item, diagonal // stride)
    sizes = np.array([len(t) for t in items.texts])
    enough = np.diff(cuts) >= _needed(sizes, items.budgets)[keys[1]]
    for t, k, b in keys[:, enough].T.tolist():
        size, edits = len(items.texts[k]), int(items.budgets[k])
        low = b * (2 * edits + 1) - size
        begin = max(low - edits, int(bounds[t]))
        end = min(low + 2 * (2 * edits + 1) + size + edits, int(bounds[t + 1]))
        found = align(items.texts[k], data[begin:end].tobytes(), edits)
        if found:
            place_found = (found[0], begin - int(bounds[t]) + found[1], 1.0)
            best[t, k] = min(best.get((t, k), place_found), place_found)
    whole = np.array([t * len(sizes) + k for t, k in best], dtype=np.int64)
    rest = ~np.isin(text * len(sizes) + item, whole)
    return best | _search_windows(items, data, bounds, text[rest], diagonal[rest], item[rest], place[rest])


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items, folded, in blocks of about ``BLOCK_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.octet_length("text") >= Q)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).distinct().collect()
        if rows:
            table = _FOLD.tobytes()
            yield Items([r.item_id for r in rows], [r.text.encode().translate(table) for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List every benchmark item that occurs in a document, whole or in part.

    Returns ``doc_id``, ``item_id``, ``edits``, ``end_byte`` (where the
    occurrence ends in the text's UTF-8 bytes) and ``share`` (of the item's
    bytes), one row for each pair of a document and an item.  For an item that
    occurs whole, it is the occurrence with the fewest edits.  Otherwise quotes
    of ``WINDOW_WORDS`` words or more count: ``edits`` is then the most that one
    of its windows takes, and ``end_byte`` the end of the last.  Items shorter
    than ``Q`` bytes cannot be told from chance and are left out.  Null texts match
    nothing.  Null and repeated ids are reported as they are, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, edits int, end_byte long, share double"
    leaks = spark.createDataFrame([], schema)
    for items in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for texts in text_chunks(batch.column(1)):
                    found = _search(items, _FOLD[texts.data], texts.bounds)
                    ids = batch.column(0).slice(texts.first, len(texts)).to_pylist()
                    rows = [(ids[t], items.ids[k], *occurrence) for (t, k), occurrence in found.items()]
                    if rows:
                        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64())
                        columns = [pa.array(c, type=kind) for c, kind in zip(zip(*rows), kinds)]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "edits", "end_byte", "share"])

        leaks = leaks.unionByName(texts_of(docs).where(F.octet_length("text") >= Q // 2).mapInArrow(search, schema))
    return leaks


@keeps_other_columns
def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents in which no item of the ``benchmark`` table occurs, not even in part, with all their columns."""
    row = F.xxhash64("doc_id", "text")  # Rows that agree in these get the same verdict.
    leaks = find_leaks(docs.withColumn("doc_id", row), read_table(spark, tables_dir, "benchmark"))
    dropped = stored(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaked")
    return docs.join(sent_if_small(dropped), row == F.col("_row"), "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table that occur in the whole ``documents`` table."""
    return find_leaks(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
