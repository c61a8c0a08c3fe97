"""Scoring texts by a language model learned from the corpus itself.

Every word of the training documents is counted, and every word that occurs
``MIN_COUNT`` times or more belongs to the vocabulary, which so grows with the
corpus.  A word's probability has two levels: that of its class after the two
words before it, by a log-bilinear model (:mod:`cfspark.llm.bilinear`), times
its share in the class.  The most frequent words are classes of their own, the
others are grouped by the words that they stand next to, the end of a text is a
class, and so are all words outside the vocabulary, seen or not.  Both levels
add up to one, so whole texts have normalised probabilities.

Each partition trains on its own texts from the common parameters, and the
results are averaged by their number of tokens.

Counts of the most frequent words are sent to every task; the others, a few
percent of all tokens, are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.bilinear import Bilinear, Trainer, summed_rows
from cfspark.llm.storage import read_documents, stored, texts_of
from cfspark.llm.word_hash import Texts, WordIndex, split_words, text_chunks

#: Occurrences that make a word part of the vocabulary.
MIN_COUNT = 5
#: The most frequent words, which are classes of their own.
OWN_CLASSES = 254
#: Classes of the other words of the vocabulary.
GROUPS = 256
#: Neighbouring words are told apart by this many hash values when words are grouped.
NEIGHBOURS = 32
#: The most frequent of the grouped words, which settle the centres of the groups.
CENTRE_WORDS = 1 << 14
#: Words whose counts every task holds (4 MB).
SHARED_WORDS = 1 << 18
#: Training documents are dealt into this many rounds, with an average after each.
ROUNDS = 2
#: Parameters averaged in one task.
FAN_IN = 64
SMOOTHING = 0.1
#: Stands for the end of a text among the word hashes.
END = 0


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [split_words(texts, fold_case=True).hashes for texts in text_chunks(batch.column(1))]
        words, counts = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_counts=True)
        words, counts = np.append(words, np.uint64(END)), np.append(counts, batch.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _frequent_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``SHARED_WORDS`` of the most frequent words with their counts, most frequent first."""
    words = counts.where(F.col("word") != END).withColumn("level", F.floor(8 * F.log2("n")))
    room, least = SHARED_WORDS, None
    for level, size in sorted(words.groupBy("level").count().collect(), reverse=True):
        room -= size
        if room < 0:
            break
        least = level
    top = words.where(F.col("level") >= F.lit(least)).toArrow()
    hashes, n = top.column("word").to_numpy().astype(np.int64).view(np.uint64), top.column("n").to_numpy().astype(np.int64)
    order = np.lexsort((hashes, -n))
    return hashes[order], n[order]


def _index(words: np.ndarray) -> WordIndex:
    index = WordIndex(max(len(words), 1))
    index.add(words, np.arange(len(words), dtype=np.int32))
    return index


def _directions(places: list[list[int]], counts: list[list[int]]) -> np.ndarray:
    """Unit vectors of the square roots of each word's neighbour counts."""
    out = np.zeros((len(places), NEIGHBOURS), dtype=np.float32)
    for row, at, n in zip(out, places, counts):
        row[at] = np.sqrt(n)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _centres(words: np.ndarray, steps: int = 10) -> np.ndarray:
    """Centres of groups of similar rows; starts from the first rows."""
    centres = words[:GROUPS].copy()
    for _ in range(steps):
        sums = summed_rows(words, (words @ centres.T).argmax(axis=1), len(centres))
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), centres).astype(np.float32)
    return centres


def word_groups(texts: DataFrame, words: np.ndarray) -> np.ndarray:
    """Group words by the two words on each side of them in all texts; returns each word's group."""
    spark = texts.sparkSession
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    shared = spark.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, found = _index(shared.value), np.zeros(len(shared.value) * NEIGHBOURS, dtype=np.int32)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                split = split_words(chunk, fold_case=True)
                places = index.find(split.hashes).astype(np.int64) * NEIGHBOURS
                kinds = (split.hashes >> np.uint64(40)).astype(np.int64) % NEIGHBOURS
                text = np.repeat(np.arange(len(chunk)), np.diff(split.bounds))
                for gap in (1, 2):
                    together = text[gap:] == text[:-gap]
                    for own, other in ((places[gap:], kinds[:-gap]), (places[:-gap], kinds[gap:])):
                        known = together & (own >= 0)
                        np.add.at(found, own[known] + other[known], 1)
        cells = np.flatnonzero(found)
        for at in range(0, len(cells), 1 << 16):
            part = cells[at : at + (1 << 16)]
            columns = [pa.array((part // NEIGHBOURS).astype(np.int32)), pa.array((part % NEIGHBOURS).astype(np.int32)), pa.array(found[part])]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "kind", "n"])

    cells = texts.mapInArrow(count, "place int, kind int, n int").groupBy("place", "kind").agg(F.sum("n").alias("n"))
    rows = cells.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("kind", "n"))).alias("cells"))
    rows = stored(rows.select("place", "cells.kind", "cells.n"), "word-neighbours")
    frequent = rows.where(F.col("place") < CENTRE_WORDS).toArrow().sort_by("place")
    centres = _centres(_directions(frequent.column("kind").to_pylist(), frequent.column("n").to_pylist()))
    groups = np.zeros(len(words), dtype=np.int64)
    if not len(centres):
        return groups

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (_directions(batch.column(1).to_pylist(), batch.column(2).to_pylist()) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32))], names=["place", "nearest"])

    found = rows.mapInArrow(assign, "place int, nearest int").toArrow()
    groups[found.column("place").to_numpy()] = found.column("nearest").to_numpy()
    return groups


@dataclass
class Vocabulary:
    """Counts of the words that every task holds, most frequent first, and their classes.

    ``groups`` has a group for each word from ``OWN_CLASSES`` on that occurs
    ``MIN_COUNT`` times; ``total`` and ``distinct`` count all tokens.  Classes
    are the most frequent words, the groups, the end of a text and all others.
    """

    words: np.ndarray
    counts: np.ndarray
    groups: np.ndarray
    end_count: int
    total: int
    distinct: int

    def __post_init__(self) -> None:
        own = min(OWN_CLASSES, int((self.counts >= MIN_COUNT).sum()))
        used, groups = np.unique(self.groups, return_inverse=True)
        self.classes = np.concatenate((np.arange(own), own + groups)).astype(np.int64)
        self.end = own + len(used)
        self.other = self.end + 1
        grouped = self.counts[: len(self.classes)]
        self.class_totals = np.bincount(self.classes, weights=grouped, minlength=self.end)
        self.other_total = self.total - self.end_count - int(grouped.sum())
        self.other_distinct = self.distinct - (self.end_count > 0) - len(self.classes)
        shares = np.concatenate((self.class_totals, [self.end_count, self.other_total])) + SMOOTHING
        self.shares = shares / shares.sum()
        self.classes = np.append(self.classes, np.full(len(self.words) - len(self.classes), self.other))
        rare = self.classes == self.other
        totals = np.append(self.class_totals, [1, 1])[self.classes]
        #: Log10 of each word's share in its class.
        self.inside = np.log10(np.where(rare, (self.counts + SMOOTHING) / self.other_denominator, self.counts / totals))

    def index(self) -> WordIndex:
        return _index(self.words)

    @property
    def denominator(self) -> float:
        return self.total + SMOOTHING * (self.distinct + 1)

    @property
    def other_denominator(self) -> float:
        return self.other_total + SMOOTHING * (self.other_distinct + 1)

    def triples(self, places: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Classes of the two predecessors and of each token, and the bounds of each text's tokens."""
        classes = np.append(self.classes, self.other)[places]  # Place -1, a word that is not held, is the last.
        word = np.insert(classes, bounds[1:], self.end).astype(np.int64)
        token_bounds = bounds + np.arange(len(bounds))
        last = np.concatenate(([self.end], word[:-1]))
        before = np.concatenate(([self.end], last[:-1]))
        before[token_bounds[:-1]] = self.end
        return before, last, word, token_bounds


def _average(group: pa.Table) -> pa.Table:
    weights = group.column("weight").to_numpy().astype(np.float64)
    parameters = [np.frombuffer(p, dtype=np.float32) for p in group.column("parameters").to_pylist()]
    mean = sum(w * p for w, p in zip(weights, parameters)) / max(weights.sum(), 1)
    return pa.table(
        {
            "place": pa.array([group.column("place")[0].as_py()], type=pa.int64()),
            "weight": pa.array([int(weights.sum())], type=pa.int64()),
            "parameters": pa.array([mean.astype(np.float32).tobytes()], type=pa.binary()),
        }
    )


def train_model(texts: DataFrame, vocabulary: Vocabulary) -> Bilinear:
    """Train on all texts; every document takes part in one of the rounds."""
    spark = texts.sparkSession
    model = Bilinear.start(vocabulary.shares)
    shared = spark.sparkContext.broadcast(vocabulary)
    schema = "place long, weight long, parameters binary"
    for number in range(ROUNDS):
        start = model.pack()

        def train(batches: Iterator[pa.RecordBatch], start=start, number=number) -> Iterator[pa.RecordBatch]:
            vocabulary, place = shared.value, TaskContext.get().partitionId()
            index = vocabulary.index()
            trainer = Trainer(Bilinear.unpack(start, len(vocabulary.shares)), vocabulary.shares, place + number)
            seen = 0
            for batch in batches:
                for chunk in text_chunks(batch.column(1)):
                    words = split_words(chunk, fold_case=True)
                    before, last, word, _ = vocabulary.triples(index.find(words.hashes), words.bounds)
                    trainer.learn(before, last, word)
                    seen += len(word)
            if seen:
                columns = [pa.array([place]), pa.array([seen]), pa.array([trainer.model.pack()], type=pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "weight", "parameters"])

        part = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number)
        trained = stored(part.mapInArrow(train, schema), "parameters")
        left = trained.agg(F.max("place")).first()[0]
        while left:
            left //= FAN_IN
            trained = trained.withColumn("place", F.floor(F.col("place") / FAN_IN))
            trained = trained.groupBy("place").applyInArrow(_average, schema)
        row = trained.first()
        if row:
            model = Bilinear.unpack(bytes(row.parameters), len(vocabulary.shares))
    return model


def _totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[bounds])


def _score_chunk(texts: Texts, vocabulary: Vocabulary, index: WordIndex, model: Bilinear, constants: np.ndarray) -> list[pa.Array]:
    """Scores of each text without the words that no task holds, and those words with their numbers."""
    words = split_words(texts, fold_case=True)
    places = index.find(words.hashes)
    before, last, word, token_bounds = vocabulary.triples(places, words.bounds)
    known = places >= 0
    counts = np.where(known, vocabulary.counts[places] if len(vocabulary.counts) else 0, 0) + SMOOTHING
    base = np.where(known, np.log10(counts / vocabulary.denominator), 0)
    inside = np.append(vocabulary.inside, 0)[places]
    model_score = _totals(model.log_probability(before, last, word, constants), token_bounds) / np.log(10)
    end = np.log10((vocabulary.end_count + SMOOTHING) / vocabulary.denominator)
    n_known = _totals(known, words.bounds).astype(np.int64) + (vocabulary.end_count > 0)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[~known]
    pairs, repeats = np.unique(np.stack([owner.astype(np.uint64), words.hashes[~known]]), axis=1, return_counts=True)
    rare_bounds = pa.array(np.searchsorted(pairs[0], np.arange(len(texts) + 1)).astype(np.int32))
    return [
        pa.array(np.diff(token_bounds).astype(np.int64)),
        pa.array(n_known),
        pa.array(_totals(base, words.bounds) + end),
        pa.array(model_score + _totals(inside, words.bounds)),
        pa.ListArray.from_arrays(rare_bounds, pa.array(np.ascontiguousarray(pairs[1]).view(np.int64))),
        pa.ListArray.from_arrays(rare_bounds, pa.array(repeats.astype(np.int64))),
    ]


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text by a unigram model and by the log-bilinear one.

    Both learn from the documents whose CRC-32 of the id is not 0 modulo 10.
    Words are compared with A-Z lower-cased, and the end of a text counts as a
    token.  Returns one row per row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities of the whole text.
    A null text is empty; rows with a null id are trained on; other columns
    are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = texts_of(docs)
    training = texts.where(~_held_out())
    counts = stored(
        training.mapInArrow(_count_batches, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words, n = _frequent_words(counts)
    groups = word_groups(training, words[: int((n >= MIN_COUNT).sum())][OWN_CLASSES:])
    vocabulary = Vocabulary(words, n, groups, ends, total, distinct)
    model = train_model(training, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, model, model.log_constants()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model, constants = shared.value
        index = vocabulary.index()
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                found = _score_chunk(chunk, vocabulary, index, model, constants)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, len(chunk)), *found], names=names)

    schema = "doc_id long, n_tokens long, n_known long, base double, model double, rare array<long>, repeats array<long>"
    names = [field.split()[0] for field in schema.split(", ")]
    scored = stored(texts.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "repeats")).alias("found"))
    rare = rare.select("row", F.col("found.rare").alias("word"), F.col("found.repeats").alias("repeats"))
    count = F.coalesce("n", F.lit(0))
    rare = (
        rare.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(count > 0, F.col("repeats")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("repeats") * F.log10((count + SMOOTHING) / vocabulary.denominator)).alias("rare_base"),
            F.sum(F.col("repeats") * F.log10((count + SMOOTHING) / vocabulary.other_denominator)).alias("rare_model"),
        )
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        _held_out().alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("model") + F.coalesce("rare_model", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return score_texts(read_documents(spark, tables_dir))
