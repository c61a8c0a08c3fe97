"""Rule-based quality filtering that weighs each failure by its host.

Every document is measured and judged by simple rules.  A single failure can be
chance (a table, a list of codes), but where many documents of one host fail,
it is how the host writes.  So failures are counted per host, and each host's
rate is shrunk towards the corpus by a beta prior fitted to all hosts: small
hosts stay near the average until they have shown otherwise.  A document that
fails a rule is dropped if its host's shrunk rate is high.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.storage import keeps_other_columns, read_documents, sent_if_small, stored
from cfspark.llm.word_hash import Texts, mix64, seeded_odd, shingle_hashes, span_hashes, split_words, text_chunks

#: Fewer words than this, or more repeated ones than the share below, always fail.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Documents that fail a rule go if their host's shrunk failure rate is at least this.
MAX_HOST_FAILURE_RATE = 0.02

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of true marks between consecutive bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))[bounds])


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it a repeat of another place; is it not the only distinct place."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    any_ = later.copy()
    any_[order[:-1][same]] = True
    return later, any_


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    data, bounds = texts.data, texts.bounds
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    salt = seeded_odd(11, len(texts))

    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    characters = (np.cumsum(in_word[:-1], dtype=np.int8) == 1) & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    ends = np.concatenate((starts[1:], [len(data)])) if len(starts) else starts
    line_text = np.searchsorted(bounds, starts, side="right") - 1
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_text = starts[has_word], ends[has_word], line_text[has_word]
    ends = ends - (data[ends - 1] == ord("\n"))
    repeated_line, _ = _seen_before(mix64(span_hashes(texts, starts, ends) + salt[line_text]))

    windows, window_bounds = shingle_hashes(words, 3)
    n_windows = np.diff(window_bounds)
    window_text = np.repeat(np.arange(len(texts)), n_windows)
    _, repeated = _seen_before(mix64(windows + salt[window_text]))
    repeated &= n_words[window_text] >= 3
    at = (np.arange(len(windows)) - window_bounds[window_text] + words.bounds[window_text])[repeated]
    covered = np.zeros(len(words.starts) + 2, dtype=bool)
    for k in range(3):
        covered[at + k] = True
    return {
        "n_words": n_words,
        "word_chars": _per_text(characters, bounds),
        "n_symbols": _per_text(_IS_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(line_text[repeated_line], minlength=len(texts)),
        "n_repeat_words": _per_text(covered[:-2], words.bounds),
        "n_lines": np.bincount(line_text, minlength=len(texts)),
        "n_capitals": _per_text(_IS_CAPITAL[data], bounds),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column(2)):
            found = _measure(texts)
            rows = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), *(pa.array(found[name].astype(np.int64)) for name in _MEASURES)],
                names=["doc_id", "host", *_MEASURES],
            )


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _rule_failed() -> Column:
    """Rules on the make-up of a text: symbols, capitals, word length and repeated lines."""
    return (
        (10 * F.col("n_symbols") > F.col("n_words"))
        | (2 * F.col("n_capitals") > F.col("word_chars"))
        | (F.col("word_chars") < 2 * F.col("n_words"))
        | (F.col("word_chars") > 20 * F.col("n_words"))
        | (10 * F.col("n_dup_lines") > 3 * F.greatest("n_lines", F.lit(10)))
    )


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Shrunk failure rate per host from rows of ``host`` and ``rule_failed``.

    The prior's mean and strength come from the hosts' own rates by the method
    of moments, each host weighing as much as it has documents.
    """
    hosts = stored(
        measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("rule_failed").cast("long")).alias("failed")),
        "hosts",
    )
    total, failed, squares, inverse = hosts.agg(
        F.sum("n"), F.sum("failed"), F.sum(F.col("failed") * F.col("failed") / F.col("n")), F.count("*")
    ).first()
    mean = failed / total if total else 0.0
    spread = (squares or 0.0) - (total or 0) * mean * mean
    noise = mean * (1 - mean)
    # Weighted variance between hosts: what exceeds the binomial noise of (hosts - 1) rates.
    between = max(spread - noise * max(inverse - 1, 0), 0.0) / total if total else 0.0
    strength = min(max(noise / between - 1, 1.0), 1e4) if between > 0 else 1e4
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", rate.alias("host_failure_rate"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in three-word windows that occur twice or
    more), ``base_failed`` (too short or too repetitive), ``kept``,
    ``rule_failed`` and ``host_failure_rate``.  The host is the ``source``
    column; documents without one share a host.  A null text is empty, so it
    fails; ids may be null or repeat.  Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("host"), "text"
    )
    schema = "doc_id long, host string, " + ", ".join(f"{name} long" for name in _MEASURES)
    measured = stored(
        texts.mapInArrow(_measure_batches, schema)
        .withColumn("base_failed", _base_failed())
        .withColumn("rule_failed", _rule_failed()),
        "measures",
    )
    rates = host_failure_rates(measured).withColumnRenamed("host", "rated")
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("rated")))
    failed = F.col("base_failed") | (F.col("rule_failed") & (F.col("host_failure_rate") >= MAX_HOST_FAILURE_RATE))
    return judged.select(
        "doc_id", *_MEASURES[:5], "base_failed", (~failed).alias("kept"), "rule_failed", "host_failure_rate"
    )


@keeps_other_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept, with all their columns."""
    row = F.xxhash64("doc_id", "source", "text")  # Rows that agree in these get the same verdict.
    dropped = judge_quality(docs.withColumn("doc_id", row)).where("not kept").select(F.col("doc_id").alias("_row")).distinct()
    return docs.join(sent_if_small(dropped), row == F.col("_row"), "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts for the whole ``documents`` table."""
    return judge_quality(read_documents(spark, tables_dir))
