"""Near-duplicate documents by min-max hashing.

Every document is the set of its runs of five words.  Each hash permutation
keeps both the smallest and the largest value of the set, so a signature costs
half as many permutations as its length, and the two ends estimate the same
similarity with less variance than two independent minima.

1. Documents with equal sets form one class, represented by the smallest id.
2. Signatures are cut into bands; classes that agree on a band share a bucket.
   Bands are as long as they can be while a pair at the threshold meets nowhere
   with a probability of at most 1e-5: 8 values at 0.85, 6 at 0.8.
3. Each bucket's smallest member is compared with the others on their full
   sets.  Most copies are joined here, by one comparison each.
4. Members of a bucket that are still apart are compared by their signatures
   inside the bucket (in blocks, if it is large); pairs whose estimate is
   within 4.5 standard deviations of the threshold are confirmed there on full
   sets.  A set is sent once per bucket, so the data sent grows with the documents
   and not with the pairs, and only links that connect something new are returned.
5. Links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.components import connected_components
from cfspark.llm.storage import ROW_KEY, keeps_other_columns, read_documents, sent_if_small, stored, texts_of, with_row_keys
from cfspark.llm.word_hash import mix64, seeded_odd, shingle_hashes, split_words, text_chunks

SHINGLE_WORDS = 5
#: Documents link when 100 * |intersection| >= LINK_PERCENT * |union|.
LINK_PERCENT = 85
#: The same where near copies are removed from a corpus.
REMOVAL_PERCENT = 80
PERMUTATIONS = 160
#: Chance that a pair at the threshold shares no band.
MAX_MISSED = 1e-5
#: Random signs kept of each signature value, to estimate similarity by a product.
SIGNS = 4
#: Members of a bucket compared with each other in one task.
BLOCK_MEMBERS = 4096
#: Bytes of full sets in one block; a worker holds two blocks and an index of their values.
BLOCK_BYTES = 8 << 20

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_high long, set_low long, signs binary, bands array<long>"
)
_MULTIPLIERS = (seeded_odd(101, PERMUTATIONS) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MASKS = (seeded_odd(102, PERMUTATIONS) >> np.uint64(32)).astype(np.uint32)


def band_length(link_percent: int) -> int:
    """Most values a band can have without missing pairs at the threshold."""
    missed = lambda size: (1 - (link_percent / 100) ** size) ** (2 * PERMUTATIONS // size)
    return max((size for size in range(1, 2 * PERMUTATIONS + 1) if missed(size) <= MAX_MISSED), default=1)


def least_estimate(link_percent: int) -> float:
    """The threshold less 4.5 standard deviations of an estimate from signs."""
    share = link_percent / 100
    variance = (share + (1 - share) / SIGNS - share**2) / (2 * PERMUTATIONS)
    return share - 4.5 * variance**0.5


def _distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort each text's hashes in place; true where a value occurs first."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[start:end].sort()
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    first[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return first


def _signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest and largest value of each text's set under every permutation."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), 2 * PERMUTATIONS), dtype=np.uint32)
    for k in range(PERMUTATIONS):
        permuted = (values ^ _MASKS[k]) * _MULTIPLIERS[k]
        out[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        out[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    return out


def _band_keys(signatures: np.ndarray, length: int) -> np.ndarray:
    bands = signatures.shape[1] // length
    parts = signatures[:, : bands * length].reshape(len(signatures), bands, length).astype(np.uint64)
    keys = (parts * seeded_odd(103, length)).sum(axis=2, dtype=np.uint64)
    return mix64(keys + seeded_odd(104, bands)).view(np.int64)


def _sign_bits(signatures: np.ndarray) -> np.ndarray:
    codes = ((signatures ^ (signatures >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SIGNS)
    bits = (codes[:, :, None] >> np.arange(SIGNS, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.reshape(len(signatures), -1).astype(np.uint8), axis=1)


def _sketch_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    n_bands = 2 * PERMUTATIONS // length
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            hashes, bounds = shingle_hashes(split_words(texts, fold_case=True), SHINGLE_WORDS)
            first = _distinct_sets(hashes, bounds)
            filled = np.diff(bounds) > 0
            starts = bounds[:-1][filled]
            counts = np.zeros(len(texts), dtype=np.int64)
            high = np.zeros(len(texts), dtype=np.uint64)
            low = np.zeros(len(texts), dtype=np.uint64)
            signs = np.zeros((len(texts), 2 * PERMUTATIONS * SIGNS // 8), dtype=np.uint8)
            bands = np.zeros((0, n_bands), dtype=np.int64)
            if len(starts):
                counts[filled] = np.add.reduceat(first.astype(np.int64), starts)
                low[filled] = np.add.reduceat(np.where(first, hashes, np.uint64(0)), starts)
                high[filled] = np.add.reduceat(np.where(first, mix64(~hashes), np.uint64(0)), starts)
                signatures = _signatures(hashes, starts)
                signs[filled] = _sign_bits(signatures)
                bands = _band_keys(signatures, length)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, len(texts)),
                    pa.array(counts),
                    pa.array(high.view(np.int64)),
                    pa.array(low.view(np.int64)),
                    pa.array([row.tobytes() for row in signs], type=pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(filled) * n_bands)).astype(np.int32)),
                        pa.array(bands.reshape(-1)),
                    ),
                ],
                names=["doc_id", "n_shingles", "set_high", "set_low", "signs", "bands"],
            )


class _Groups:
    """Members of a block that links connect, given their labels and full sets."""

    def __init__(self, labels: np.ndarray, sets: list[bytes], link_percent: int):
        self.labels, self.link_percent = labels.tolist(), link_percent
        self.parent = {label: label for label in self.labels}
        hashes = [np.frombuffer(s, dtype=np.uint64) for s in sets]
        values, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        self.codes = np.split(codes, np.cumsum([len(h) for h in hashes])[:-1])
        self.marked = np.zeros(len(values), dtype=bool)

    def first_of(self, member: int) -> int:
        label, parent = self.labels[member], self.parent
        while parent[label] != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    def link(self, one: int, others: list[int]) -> Iterator[int]:
        """Link a member to the others that are similar enough and not yet connected to it."""
        own = self.codes[one]
        self.marked[own] = True
        for other in others:
            if self.first_of(one) != self.first_of(other):
                shared = np.count_nonzero(self.marked[self.codes[other]])
                if 100 * shared >= self.link_percent * (len(own) + len(self.codes[other]) - shared):
                    self.parent[self.first_of(one)] = self.first_of(other)
                    yield other
        self.marked[own] = False


def _bucket_links(group: pa.Table, link_percent: int) -> pa.Table:
    """Links inside one bucket (or between two of its blocks) that connect what was apart.

    Skips pairs that are already connected, whose sizes rule a link out, or
    that meet in an earlier band too, where they are found as well.
    """
    block = group.column("block").to_numpy()
    left_block, right_block = group.column("left_block")[0].as_py(), group.column("right_block")[0].as_py()
    left, right = np.flatnonzero(block == left_block), np.flatnonzero(block == right_block)
    ids, labels = group.column("rep").to_numpy(), group.column("label").to_numpy()
    sizes = group.column("n_shingles").to_numpy()
    packed = np.frombuffer(b"".join(group.column("signs").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
    bands = group.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    band = np.flatnonzero(bands[0] == group.column("bucket")[0].as_py())[0]
    other = np.unpackbits(packed[right], axis=1).astype(np.float32) * 2 - 1
    groups, links = None, []
    for at in range(0, len(left), 512):
        rows = left[at : at + 512]
        estimate = (np.unpackbits(packed[rows], axis=1).astype(np.float32) * 2 - 1) @ other.T / other.shape[1]
        a, b = np.nonzero(estimate >= least_estimate(link_percent))
        a, b = rows[a], right[b]
        keep = (labels[a] != labels[b]) & (100 * np.minimum(sizes[a], sizes[b]) >= link_percent * np.maximum(sizes[a], sizes[b]))
        if left_block == right_block:
            keep &= ids[a] < ids[b]
        a, b = a[keep], b[keep]
        keep = (bands[a] == bands[b]).argmax(axis=1) == band
        a, b = a[keep], b[keep]
        if len(a) and groups is None:
            groups = _Groups(labels, group.column("shingles").to_pylist(), link_percent)
        for one, others in zip(np.unique(a).tolist(), np.split(b, np.flatnonzero(np.diff(a)) + 1)):
            links += [(ids[one], ids[other]) for other in groups.link(one, others.tolist())]
    found = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _confirm_batches(batches: Iterator[pa.RecordBatch], link_percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b) whose full shingle sets are similar enough."""
    for batch in batches:
        sets: dict[int, np.ndarray] = {}
        for id_column, text_column in ((0, 2), (1, 3)):
            ids, places = np.unique(batch.column(id_column).to_numpy(), return_index=True)
            new = np.array([i not in sets for i in ids.tolist()], dtype=bool)
            ids, column = ids[new], batch.column(text_column).take(pa.array(places[new]))
            for texts in text_chunks(column):
                hashes, bounds = shingle_hashes(split_words(texts, fold_case=True), SHINGLE_WORDS)
                first = _distinct_sets(hashes, bounds)
                for i in range(len(texts)):
                    part = slice(bounds[i], bounds[i + 1])
                    sets[int(ids[texts.first + i])] = hashes[part][first[part]]
        linked = []
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            linked.append(100 * shared >= link_percent * (len(sets[a]) + len(sets[b]) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked))


def _confirmed(pairs: DataFrame, texts: DataFrame, link_percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose documents pass the similarity on full sets."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(lambda batches: _confirm_batches(batches, link_percent), "a long, b long")


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingle hashes, as bytes."""
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            hashes, bounds = shingle_hashes(split_words(texts, fold_case=True), SHINGLE_WORDS)
            first = _distinct_sets(hashes, bounds)
            sets = [hashes[a:b][first[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            ids = batch.column(0).slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, type=pa.binary())], names=["doc_id", "shingles"])


def duplicate_groups(docs: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """Find groups of documents that near-duplicate links connect.

    Two documents link if their sets of five-word runs have a Jaccard
    similarity of at least ``link_percent`` / 100.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set of five-word runs), ``component_id`` (smallest id of its group)
    and ``kept`` (true for that smallest document).  Words are compared with
    A-Z lower-cased.  A document without words links with nothing; one with
    fewer than five words is a single run.  A null text is empty.  A document
    with a null id links with nothing, has a null group and is kept.  Rows
    that share an id are one node: they get the same group and verdict.  Only
    ``doc_id`` and ``text`` are read; an empty table gives no rows.
    """
    texts = texts_of(docs)
    length = band_length(link_percent)
    sketches = stored(texts.mapInArrow(lambda batches: _sketch_batches(batches, length), _SKETCH_SCHEMA), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_high", "set_low")
        .agg(F.min("doc_id").alias("rep")),
        "classes",
    )
    reps = sketches.join(
        classes.select(F.col("rep").alias("doc_id"), "set_high", "set_low"), ["doc_id", "set_high", "set_low"]
    )
    places = reps.select(F.col("doc_id").alias("rep"), "n_shingles", F.explode("bands").alias("bucket"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, 8 * F.sum("n_shingles") / BLOCK_BYTES)).cast("int")
    shared = places.groupBy("bucket").agg(F.count("*").alias("members"), blocks.alias("blocks"), F.min("rep").alias("centre"))
    buckets = stored(places.drop("n_shingles").join(shared.where("members > 1"), "bucket"), "buckets")
    members = buckets.select(F.col("rep").alias("doc_id")).distinct()
    candidates = stored(texts.join(sent_if_small(members), "doc_id", "left_semi"), "candidate-texts")

    spokes = buckets.where("rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct()
    links = stored(_confirmed(spokes, candidates, link_percent), "centre-links")
    near = links.groupBy(F.col("b").alias("rep")).agg(F.min("a").alias("parent"))
    further = near.select(F.col("rep").alias("parent"), F.col("parent").alias("grandparent"))
    labels = near.join(further, "parent", "left").select("rep", F.coalesce("grandparent", "parent").alias("label"))

    open_members = buckets.join(labels, "rep", "left").withColumn("label", F.coalesce("label", "rep"))
    divided = open_members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    open_members = stored(open_members.join(divided.where("low < high").select("bucket"), "bucket"), "open-members")
    needed = open_members.select(F.col("rep").alias("doc_id")).distinct()
    sets = candidates.join(needed, "doc_id", "left_semi").mapInArrow(_set_batches, "doc_id long, shingles binary")
    open_members = (
        open_members.join(stored(sets, "full-sets").withColumnRenamed("doc_id", "rep"), "rep")
        .join(reps.select(F.col("doc_id").alias("rep"), "n_shingles", "signs", "bands"), "rep")
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left_block", F.least("block", "facing"))
        .withColumn("right_block", F.greatest("block", "facing"))
        .drop("centre", "members", "blocks", "facing")
    )
    apart = open_members.groupBy("bucket", "left_block", "right_block").applyInArrow(
        lambda group: _bucket_links(group, link_percent), "a long, b long"
    )
    all_links = links.unionByName(apart)
    components = connected_components(all_links)

    groups = classes.join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_high", "set_low", F.coalesce("component", "rep").alias("component_id")
    )
    found = sketches.select("doc_id", "n_shingles", "set_high", "set_low").join(
        groups, ["set_high", "set_low"], "left"
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


@keeps_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, with all its columns.

    It is the one with the smallest id; rows without an id come last.  Rows
    are compared one by one, so repeats of a row go as well.
    """
    rows = with_row_keys(docs)
    groups = duplicate_groups(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"), REMOVAL_PERCENT)
    groups = stored(groups.select(F.col("doc_id").alias(ROW_KEY), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    first = groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(F.min(order).alias("first"))
    dropped = groups.join(first.select(F.col(f"first.{ROW_KEY}")), ROW_KEY, "left_anti").select(ROW_KEY)
    return rows.join(sent_if_small(dropped), ROW_KEY, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return duplicate_groups(read_documents(spark, tables_dir), LINK_PERCENT)
