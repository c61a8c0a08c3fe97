"""Hard negatives for contrastive training, from exact whole-number scores.

For a pair of an anchor and a positive, a hard negative has another label and
scores nearly as high as the positive, but not so high that it is likely a
mislabelled positive.  Finding them takes the score of every anchor with every
row.  Components are whole numbers of a few bits, so these inner products are
looked up instead of multiplied (the method of the Four Russians): for each group
of eight dimensions an anchor has a table of its 256 subset sums, and a row's
eight bits of one bit plane are an index into it.  Shifting and adding the
looked-up sums plane by plane gives the full score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cfspark.llm.storage import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: A row takes part only if its scaled components lie within this bound, so that 64 bits hold every score.
MAX_COMPONENT = 1 << 23
N_POSITIVES, N_NEGATIVES = 5, 10
#: Scores of negatives lie between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90

#: Rows and anchors whose scores are computed together, and rows whose sums are looked up in one go.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 128
LOOKUP_ROWS = 512
#: Scores computed by one task, about a minute's work.
TASK_SCORES = 1 << 29

_MIN, _MAX = -(1 << 62), 1 << 62
_BLOCK_SCHEMA = "n_planes int, n_groups int, ids binary, labels binary, planes binary"
_ANCHOR_SCHEMA = "anchor_ids binary, anchor_labels binary, targets binary, least binary, most binary, vectors binary"


def usable_rows(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and the scaled whole-number ``vector`` of all rows that can be scored."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(
        "embedding",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < MAX_COMPONENT),
    )
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    return vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector")
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows, filled up with zeros to the same multiple of eight dimensions."""
    lengths = vectors.value_lengths().to_numpy()
    width = -(-int(lengths.max(initial=1)) // 8) * 8
    matrix = np.zeros((len(lengths), max(width, 8)), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows as bit planes, the highest (the sign) first, with one byte per eight dimensions."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            order = np.argsort(rows.column(0).to_numpy(), kind="stable")
            matrix = _matrix(rows.column(2))[order]
            n_planes = int(np.maximum(matrix, ~matrix).max()).bit_length() + 1
            planes = [np.packbits((matrix >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(n_planes)]
            # Plane, group, row: each group's bytes of all rows lie together.
            planes = np.stack(planes[::-1]).transpose(0, 2, 1)
            ids, labels = (rows.column(k).to_numpy()[order] for k in (0, 1))
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "n_planes": n_planes,
                        "n_groups": planes.shape[1],
                        "ids": ids.tobytes(),
                        "labels": labels.tobytes(),
                        "planes": planes.tobytes(),
                    }
                ],
                schema=pa.schema(
                    [("n_planes", pa.int32()), ("n_groups", pa.int32())]
                    + [(name, pa.binary()) for name in ("ids", "labels", "planes")]
                ),
            )


def _pack_anchors(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of ``size`` search targets: (anchor, label, target, least, most, vector)."""
    names = ["anchor_ids", "anchor_labels", "targets", "least", "most"]
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            rows = batch.slice(at, size)
            matrix = _matrix(rows.column(5))
            row = {name: rows.column(k).to_numpy().tobytes() for k, name in enumerate(names)}
            yield pa.RecordBatch.from_pylist(
                [{**row, "vectors": matrix.tobytes()}],
                schema=pa.schema([(name, pa.binary()) for name in [*names, "vectors"]]),
            )


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions the sums of all 256 subsets: (group, subset, vector)."""
    groups = vectors.reshape(len(vectors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((groups.shape[0], 1, len(vectors)), dtype=vectors.dtype)
    for k in range(8):
        sums = np.concatenate((sums, sums + groups[:, k : k + 1]), axis=1)
    return sums


def look_up_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of rows (as bit planes) and anchors (as subset sums): (row, anchor)."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    for k, plane in enumerate(planes):
        scores += scores
        for group in range(min(len(plane), len(sums))):
            looked_up = sums[group].take(plane[group], axis=0)
            if k:
                scores += looked_up
            else:  # The sign's plane counts negatively.
                scores -= looked_up
    return scores


def _best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Mark the k highest scores of each row; of equal ones the first."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, dtype=bool)
    last = np.partition(scores, -k, axis=1)[:, -k, None]
    higher, equal = scores > last, scores == last
    return higher | (equal & (np.cumsum(equal, axis=1) <= k - higher.sum(axis=1, keepdims=True)))


def _search_batches(batches: Iterator[pa.RecordBatch], same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
    """The k best rows of each block for each target, from rows that hold a block of each."""

    def numbers(batch, name, i):
        return np.frombuffer(batch.column(name)[i].as_buffer(), dtype=np.int64)

    for batch in batches:
        for i in range(batch.num_rows):
            ids, labels = numbers(batch, "ids", i), numbers(batch, "labels", i)
            anchors, anchor_labels, targets, least, most = (
                numbers(batch, name, i) for name in ("anchor_ids", "anchor_labels", "targets", "least", "most")
            )
            n_planes, n_groups = batch.column("n_planes")[i].as_py(), batch.column("n_groups")[i].as_py()
            planes = np.frombuffer(batch.column("planes")[i].as_buffer(), dtype=np.uint8).reshape(n_planes, n_groups, len(ids))
            vectors = numbers(batch, "vectors", i).reshape(len(anchors), -1)
            # An anchor with several targets is scored once.
            _, first, of_target = np.unique(anchors, return_index=True, return_inverse=True)
            largest = int(np.abs(vectors).sum(axis=1).max()) << n_planes
            sums = subset_sums(vectors[first].astype(np.int32 if largest < 1 << 31 else np.int64))
            parts = [look_up_scores(planes[:, :, at : at + LOOKUP_ROWS], sums) for at in range(0, len(ids), LOOKUP_ROWS)]
            scores = np.concatenate(parts).T.astype(np.int64)[of_target]
            fits = (labels == anchor_labels[:, None]) == same_label
            fits &= (ids != anchors[:, None]) & (scores >= least[:, None]) & (scores <= most[:, None])
            target, row = np.nonzero(fits & _best_places(np.where(fits, scores, _MIN), k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values) for values in (anchors[target], targets[target], ids[row], scores[target, row])],
                names=["anchor_id", "target", "found_id", "score"],
            )


def _best_rows(
    blocks: DataFrame, targets: DataFrame, per_anchor: int, same_label: bool, k: int, n_tasks: int
) -> DataFrame:
    """The k best rows for each target by score, ties by smaller id: (anchor_id, target, found_id, score, rank).

    ``per_anchor`` says how many targets an anchor has at most.
    """
    packed = (
        targets.select("anchor_id", "label", "target", "least", "most", "vector")
        .sortWithinPartitions("anchor_id")
        .mapInArrow(lambda batches: _pack_anchors(batches, per_anchor * BLOCK_ANCHORS), _ANCHOR_SCHEMA)
    )
    # A block of anchors meets a block of rows: every anchor is searched in the whole table.
    pairs = blocks.repartition(n_tasks).crossJoin(stored(packed, "anchor-blocks"))
    found = pairs.mapInArrow(
        lambda batches: _search_batches(batches, same_label, k), "anchor_id long, target long, found_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _percent(score: Column, percent: int) -> Column:
    """``percent`` percent of a whole score, rounded down."""
    product = score * percent
    return F.call_function("div", product - F.pmod(product, F.lit(100)), F.lit(100))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Find hard negatives for the rows of ``vectors`` (vec_id, embedding, label) that ``is_anchor`` marks.

    A score is the inner product of two embeddings whose components were
    multiplied by ``scale`` and rounded down.  An anchor's positives are the
    ``n_positives`` best other rows with its label.  For each of them the
    ``n_negatives`` best rows with another label are returned whose score lies
    between the two percentages of the positive's: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Higher scores come first, ties by smaller id.

    Rows without id, label or embedding, with a null, infinite or NaN component
    or one beyond ``MAX_COMPONENT`` take no part.  Shorter embeddings count as
    filled up with zeros.  Rows that repeat an id count once, with the smallest
    label and embedding; other columns are ignored; an empty table gives no rows.
    """
    rows = usable_rows(vectors, scale)
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    n_rows, n_anchors = rows.count(), anchors.count()
    n_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, n_rows * n_anchors // TASK_SCORES)
    blocks = stored(rows.mapInArrow(_pack_rows, _BLOCK_SCHEMA), "vector-blocks")

    anything = {"target": F.lit(0).cast("long"), "least": F.lit(_MIN + 1), "most": F.lit(_MAX)}
    positives = stored(_best_rows(blocks, anchors.withColumns(anything), 1, True, n_positives, n_tasks), "positives")
    window = {"least": -_percent(-F.col("score"), least_percent), "most": _percent(F.col("score"), most_percent)}
    targets = positives.select("anchor_id", F.col("found_id").alias("target"), "score").withColumns(window)
    negatives = _best_rows(blocks, targets.join(anchors, "anchor_id"), n_positives, False, n_negatives, n_tasks)
    scores = positives.select("anchor_id", F.col("found_id").alias("target"), F.col("score").alias("positive_score"))
    return negatives.join(scores, ["anchor_id", "target"]).select(
        "anchor_id",
        F.col("target").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
