"""A text-quality score learned from trusted good texts and unlabelled ones.

Bad texts are rarely labelled well, so the classifier learns from positives
and unlabelled text alone.  With a share ``prior`` of good texts among the
unlabelled ones, the risk on bad texts is the unlabelled risk less the good
texts' part in it.  That estimate is unbiased but can fall below zero when the
model overfits; the non-negative form then steps back.  The model is a logistic
one over the make-up of a text, trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.storage import read_documents, stored, texts_of
from cfspark.llm.word_hash import Texts, mix64, seeded_odd, shingle_hashes, split_words, text_chunks
from cfspark.sources.tables import read_table

#: At most this many trusted and this many unlabelled rows are used for training.
SAMPLE_ROWS = 20_000
STEPS = 600
STEP_SIZE = 0.05
WEIGHT_DECAY = 1e-3

_SYMBOLS = "!?.,;:'\"()|#$%&*<>/\\=+-_@"
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", *(c.encode() for c in _SYMBOLS)]
N_FEATURES = len(_CLASSES) + 5


def _share_distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Distinct values among each text's hashes, as a share; 1 for texts without any."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = np.unique(mix64(hashes + seeded_odd(13, len(bounds))[owner]), return_index=True)[1]
    counts = np.diff(bounds)
    return np.where(counts > 0, np.bincount(owner[keys], minlength=len(counts)) / np.maximum(counts, 1), 1.0)


def text_features(texts: Texts) -> np.ndarray:
    """Make-up of each text: shares of character classes, word lengths and repetition."""
    words = split_words(texts, fold_case=True)
    n_words, n_bytes = np.diff(words.bounds), np.maximum(np.diff(texts.bounds), 1)
    kinds = np.zeros(256, dtype=np.int64)
    for number, members in enumerate(_CLASSES, 1):
        kinds[list(members)] = number
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    size = len(_CLASSES) + 1
    counts = np.bincount(owner * size + kinds[texts.data], minlength=len(texts) * size).reshape(-1, size)
    lengths = np.concatenate(([0], np.cumsum(words.ends - words.starts)))[words.bounds]
    triples, triple_bounds = shingle_hashes(words, 3)
    columns = [
        np.sqrt(counts / n_bytes[:, None]),
        np.log1p(n_words)[:, None] / 10,
        np.log1p(np.diff(lengths) / np.maximum(n_words, 1))[:, None],
        _share_distinct(words.hashes, words.bounds)[:, None],
        _share_distinct(triples, triple_bounds)[:, None],
    ]
    return np.concatenate(columns, axis=1).astype(np.float32)


@dataclass
class QualityModel:
    """A logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        margin = self._scaled(features) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -6, 6)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk from good and unlabelled feature rows.

    Without good or unlabelled rows there is nothing to learn, and every text
    scores the prior.
    """
    rows = unlabelled if len(unlabelled) else np.zeros((1, N_FEATURES), dtype=np.float32)
    prior = min(max(prior, 0.01), 0.99)
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + 0.01, np.zeros(N_FEATURES), float(np.log(prior / (1 - prior))))
    if not len(positive) or not len(unlabelled):
        return model
    good, mixed = model._scaled(positive), model._scaled(unlabelled)
    first, second = np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES + 1)
    for step in range(1, STEPS + 1):
        on_good, on_mixed = model.score(positive), model.score(unlabelled)
        # Logistic loss: of a good text called bad -log(1 - p), of one called good -log(p).
        bad_risk = -np.log1p(-on_mixed + 1e-12).mean() + prior * np.log1p(-on_good + 1e-12).mean()
        bad_good, bad_mixed = -prior * on_good / len(good), on_mixed / len(mixed)
        if bad_risk >= 0:
            to_good, to_mixed = prior * (on_good - 1) / len(good) + bad_good, bad_mixed
        else:
            to_good, to_mixed = -bad_good, -bad_mixed
        gradient = np.append(to_good @ good + to_mixed @ mixed + WEIGHT_DECAY * model.weights, to_good.sum() + to_mixed.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        change = STEP_SIZE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        model.weights = model.weights - change[:-1]
        model.bias -= float(change[-1])
    return model


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            rows = [row.tobytes() for row in text_features(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(texts.first, len(texts)), pa.array(rows, type=pa.binary())],
                names=["doc_id", "features"],
            )


def _matrix(rows: list) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(r.features) for r in rows), dtype=np.float32).reshape(-1, N_FEATURES)


def _sample(rows: DataFrame, total: int) -> np.ndarray:
    """Features of the ``SAMPLE_ROWS`` rows whose ids have the smallest hashes.

    A bound on the hash, from the rows' ``total``, leaves few rows to sort, so
    what reaches the driver does not grow with the number of partitions.
    """
    order = F.xxhash64("doc_id")
    share = 1.2 * SAMPLE_ROWS / max(total, 1)
    if share < 1:
        rows = rows.where(order < int(share * 2**64) - 2**63)
    return _matrix(rows.select("doc_id", "features").orderBy(order, "doc_id").limit(SAMPLE_ROWS).collect())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality from 0 to 1.

    ``labels`` gives ``quality`` 1 or 0 for some ``doc_id``.  Documents whose
    CRC-32 of the id is 1 modulo 3 are held out: their labels are never read.
    Of the others, up to ``SAMPLE_ROWS`` with quality 1 are the trusted texts,
    as many of any kind the unlabelled ones, and the share of 1 among all
    labels is the prior.  Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted``, one row per row of ``docs``.  Scores depend on the text
    alone; a null text is empty.  Rows with a null id are not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    described = stored(
        texts_of(docs).mapInArrow(_feature_batches, "doc_id long, features binary").withColumn("held_out", held_out),
        "features",
    )
    known = labels.select("doc_id", "quality").where(~held_out & F.col("quality").isNotNull())
    prior, n_trusted = known.agg(F.avg("quality"), F.count_if(F.col("quality") == 1)).first()
    unlabelled = described.where("not held_out")
    trusted = described.join(known.where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    model = fit_positive_unlabelled(
        _sample(trusted, n_trusted),
        _sample(unlabelled, unlabelled.count()),
        0.5 if prior is None else prior,
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.float32).reshape(-1, N_FEATURES)
            scores = model.score(features)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores.astype(np.float64)), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    return described.select("doc_id", "held_out", "features").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int"
    )


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from the ``labels`` table."""
    return score_quality(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
