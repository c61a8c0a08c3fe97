"""Mining of phrases whose words occur together far more often than apart.

Counting every phrase as a row of its own would shuffle about as many rows as
the corpus has words.  Here a prefix of one or two words is the key of one
*stripe* per block of text: an associative counter of the words that follow it.
Stripes of the same prefix are merged entry by entry, and a merged stripe gives
all that its phrases need: the extensions with their counts, how often a word
occurs (the total of its stripe) and the most frequent extension of a pair (the
largest entry of its stripe).

Only frequent pairs can begin or end a frequent triple.  So prefixes of one word
come first, and the pairs found frequent go into a filter of bounded size that
decides which triples are counted at all.

Words are told apart by a 64-bit hash of their language and letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cfspark.llm.storage import read_documents, stored
from cfspark.llm.word_hash import IS_SPACE, Texts, join_spans, mix64, split_words, text_chunks

#: Phrases with fewer occurrences are no candidates.
MIN_COUNT = 10
#: A phrase goes if a longer one with its words has at least this share of its occurrences.
SUBSUMED_PERCENT = 50
#: Phrases listed per language.
TOP = 2000

#: Words whose stripes are built together, and entries merged together; both bound the memory of a task.
BLOCK_WORDS = 1 << 20
MERGED_ENTRIES = 1 << 20
#: Bytes of corpus per slot: a frequent word's stripe is split by the following word into so many slots.
SLOT_BYTES = 1 << 34
#: Bits of the filter of frequent pairs, per pair and at most.
#: A fuller filter lets more triples be counted, which changes no result.
PAIR_BITS, MAX_FILTER_BITS = 16, 1 << 28

_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_GAPS = IS_SPACE | _ENDS_PIECE
_STRIPE_SCHEMA = "word long, second long, slot long, next array<long>, n array<long>, lang string, text string"
_PHRASE_SCHEMA = "word long, second long, next long, a long, lang string, text string"


def _slots(following: np.ndarray, slot_bits: int) -> np.ndarray:
    """The slot of each following word: the highest bits of its hash."""
    return following >> (64 - slot_bits) if slot_bits else np.zeros(len(following), dtype=np.int64)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Places where a run of rows begins that are equal in all (sorted) columns."""
    new = np.ones(len(columns[0]), dtype=bool)
    if len(new):
        new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(new)


def _merge(word: np.ndarray, second: np.ndarray, following: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up equal entries; the result is sorted by prefix and following word."""
    order = np.lexsort((following, second, word))
    word, second, following = word[order], second[order], following[order]
    at = _starts(word, second, following)
    return word[at], second[at], following[at], np.add.reduceat(n[order], at) if len(at) else n[:0]


def _occurrences(texts: Texts, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Hash of every word and of the next one in its piece (0 for none), and the distinct words: hash, language, text."""
    words = split_words(texts, fold_case=True, gaps=_GAPS)
    names = langs.dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(str(name).encode(), digest_size=8).digest(), "big") for name in names.dictionary]
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    salts = np.array(salts, dtype=np.uint64)[names.indices.to_numpy()]
    ids = mix64(words.hashes ^ salts[text]).view(np.int64)
    piece = np.cumsum(_ENDS_PIECE[texts.data])[words.starts]
    joined = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    following = np.zeros(len(ids), dtype=np.int64)
    following[:-1][joined] = ids[1:][joined]
    distinct, at = np.unique(ids, return_index=True)
    return ids, following, distinct, langs.take(pa.array(text[at])), join_spans(texts, words.starts[at], words.ends[at], fold_case=True)


def _stripe_rows(word: np.ndarray, second: np.ndarray, following: np.ndarray, slot_bits: int) -> list[pa.Array]:
    """The stripes of a block of text: word, second word, slot, and lists of following words and their counts."""
    word, second, following, n = _merge(word, second, following, np.ones(len(word), dtype=np.int64))
    slot = _slots(following, slot_bits)
    at = _starts(word, second, slot)
    bounds = pa.array(np.append(at, len(word)).astype(np.int32))
    keys = [pa.array(column[at]) for column in (word, second, slot)]
    return [*keys, *(pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (following, n))]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The word occurrences of about ``BLOCK_WORDS`` words at a time."""
    block, size = [], 0
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            found = _occurrences(texts, batch.column(0).slice(texts.first, len(texts)))
            if len(found[0]):
                block.append(found)
                size += len(found[0])
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _word_stripes(batches: Iterator[pa.RecordBatch], slot_bits: int) -> Iterator[pa.RecordBatch]:
    """Stripes of single words, with their language and text."""
    for block in _blocks(batches):
        word, following, names, langs, texts = zip(*block)
        names, at = np.unique(np.concatenate(names), return_index=True)
        word = np.concatenate(word)
        columns = _stripe_rows(word, np.zeros_like(word), np.concatenate(following), slot_bits)
        named = pa.array(at[np.searchsorted(names, columns[0].to_numpy())])
        columns += [pa.concat_arrays(parts).take(named) for parts in (langs, texts)]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "second", "slot", "next", "n", "lang", "text"])


def _pair_stripes(batches: Iterator[pa.RecordBatch], slot_bits: int, shared) -> Iterator[pa.RecordBatch]:
    """Stripes of pairs, from triples whose both pairs are in the filter."""
    bits = shared.value
    for block in _blocks(batches):
        word, following = (np.concatenate([found[k] for found in block]) for k in (0, 1))
        place = (word ^ (following.view(np.uint64) >> np.uint64(7)).view(np.int64)) & (64 * len(bits) - 1)
        frequent = (following != 0) & (bits[place >> 6] >> (place & 63) & 1).astype(bool)
        at = np.flatnonzero(frequent[:-1] & frequent[1:])
        columns = _stripe_rows(word[at], following[at], following[at + 1], slot_bits)
        columns += [pa.nulls(len(columns[0]), pa.string())] * 2
        yield pa.RecordBatch.from_arrays(columns, names=["word", "second", "slot", "next", "n", "lang", "text"])


def _phrase_rows(rows: pa.Table, merged: tuple[np.ndarray, ...], summary: np.ufunc, min_count: int) -> pa.RecordBatch:
    """What merged stripes say: a summary of each, with 0 as the next word, and the frequent extensions."""
    word, second, following, n = merged
    prefixes = _starts(word, second)
    long = np.flatnonzero((following != 0) & (n >= min_count))
    first = pa.array(np.searchsorted(rows.column("word").to_numpy(), word[prefixes]))
    columns = [
        (word[prefixes], word[long]),
        (second[prefixes], second[long]),
        (np.zeros(len(prefixes), dtype=np.int64), following[long]),
        (summary.reduceat(n, prefixes), n[long]),
    ]
    labels = [
        pa.concat_arrays([column.combine_chunks().take(first), pa.nulls(len(long), column.type)])
        for column in (rows.column("lang"), rows.column("text"))
    ]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(np.concatenate(parts)) for parts in columns), *labels],
        names=["word", "second", "next", "a", "lang", "text"],
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The stripes in tables of about ``MERGED_ENTRIES`` entries."""
    for batch in batches:
        ends = np.cumsum(batch.column("next").value_lengths().to_numpy())
        cuts = np.flatnonzero(np.diff(ends // MERGED_ENTRIES)) + 1
        for at, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > at:
                yield pa.Table.from_batches([batch.slice(at, end - at)])


def _merge_batches(
    batches: Iterator[pa.RecordBatch], slot_bits: int, summary: np.ufunc, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Merge stripes that arrive sorted by prefix and slot.

    The last stripe of a table may go on in the next one, so it is merged and
    put in front of that table.
    """
    open_stripe = None
    for rows in _slices(batches):
        if open_stripe is not None:
            rows = pa.concat_tables([open_stripe.cast(rows.schema), rows])
        lists = [rows.column(name).combine_chunks() for name in ("next", "n")]
        lengths = lists[0].value_lengths().to_numpy()
        prefix = (np.repeat(rows.column(name).to_numpy(), lengths) for name in ("word", "second"))
        merged = _merge(*prefix, *(values.flatten().to_numpy() for values in lists))
        last = rows.slice(rows.num_rows - 1)
        word, second, slot = (last.column(name)[0].as_py() for name in ("word", "second", "slot"))
        going_on = (merged[0] == word) & (merged[1] == second) & (_slots(merged[2], slot_bits) == slot)
        if not going_on.all():
            yield _phrase_rows(rows, tuple(column[~going_on] for column in merged), summary, min_count)
        for name, values in zip(("next", "n"), merged[2:]):
            values = pa.ListArray.from_arrays(pa.array([0, int(going_on.sum())], pa.int32()), pa.array(values[going_on]))
            last = last.set_column(last.schema.get_field_index(name), name, values)
        open_stripe = last
    if open_stripe is not None:
        following, n = (open_stripe.column(name).combine_chunks().flatten().to_numpy() for name in ("next", "n"))
        prefix = (np.repeat(open_stripe.column(name).to_numpy(), len(n)) for name in ("word", "second"))
        yield _phrase_rows(open_stripe, (*prefix, following, n), summary, min_count)


def _merged(stripes: DataFrame, slot_bits: int, summary: np.ufunc, min_count: int) -> DataFrame:
    """Bring the stripes of each prefix together and merge them."""
    key = ["word", "second", "slot"]
    together = stripes.repartition(*key).sortWithinPartitions(*key)
    return stored(
        together.mapInArrow(lambda batches: _merge_batches(batches, slot_bits, summary, min_count), _PHRASE_SCHEMA), "phrases"
    )


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for every pair's place, 64 to a number."""
    n_bits = min(1 << max(PAIR_BITS * pairs.count(), 64).bit_length(), MAX_FILTER_BITS)
    place = F.col("word").bitwiseXOR(F.shiftrightunsigned("next", 7)).bitwiseAND(F.lit(n_bits - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = pairs.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(n_bits // 64, dtype=np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Counts of all words, and of the pairs and triples with ``min_count`` or more occurrences.

    Returns (word, f, lang, text), (word, next, a), (word, second, next, a) and the
    most frequent extension to the right of pairs, (word, next, longest).
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slot_bits = (n_bytes // SLOT_BYTES).bit_length()
    ones = _merged(
        texts.mapInArrow(lambda batches: _word_stripes(batches, slot_bits), _STRIPE_SCHEMA), slot_bits, np.add, min_count
    )
    # A word with several slots has a total in each.
    totals = ones.where("next = 0").groupBy("word")
    words = stored(totals.agg(F.sum("a").alias("f"), F.first("lang").alias("lang"), F.first("text").alias("text")), "words")
    pairs = ones.where("next <> 0").select("word", "next", "a")
    shared = docs.sparkSession.sparkContext.broadcast(_pair_filter(pairs))
    twos = _merged(
        texts.mapInArrow(lambda batches: _pair_stripes(batches, slot_bits, shared), _STRIPE_SCHEMA),
        slot_bits,
        np.maximum,
        min_count,
    )
    triples = twos.where("next <> 0").select("word", "second", "next", "a")
    longest = twos.where((F.col("next") == 0) & (F.col("a") >= min_count))
    return words, pairs, triples, longest.select("word", F.col("second").alias("next"), F.col("a").alias("longest"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    a, left, right = (value.cast("decimal(19,0)") for value in (a, left, right))
    product = (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", product, left * right)


def mine_collocations(
    docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, subsumed_percent: int = SUBSUMED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of two or three words per language, by how much the words belong together.

    Texts are cut into pieces at ``.,;:!?`` and line ends; phrases don't reach over
    them, and A-Z counts as a-z.  A phrase's score compares its count ``a`` with
    those of its parts ``l`` and ``r`` at the weakest cut.  Phrases are left out
    if a longer one with ``min_count`` occurrences contains them in at least
    ``subsumed_percent`` of their own.  Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``, ties going
    to the higher count, then to the smaller phrase by its bytes.  A null
    language is ``und``; null and empty texts hold no words; repeated rows
    count as often as they occur; other columns, ids included, are ignored; an
    empty table gives no rows.
    """
    words, pairs, triples, longest = frequent_phrases(docs, min_count)
    sizes = words.groupBy(F.col("lang").alias("of")).agg(F.sum("f").alias("n"))
    words = words.where(F.col("f") >= min_count)

    def word(place: str, count: str, text: str) -> DataFrame:
        return words.select(F.col("word").alias(place), F.col("f").alias(count), F.col("text").alias(text))

    def pair(first: str, second: str, count: str) -> DataFrame:
        return pairs.select(F.col("word").alias(first), F.col("next").alias(second), F.col("a").alias(count))

    to_the_left = triples.select(F.col("second").alias("word"), "next", F.col("a").alias("longest"))
    longer = longest.unionByName(to_the_left).groupBy("word", "next").agg(F.max("longest").alias("longer"))
    free_pairs = (
        pairs.join(longer, ["word", "next"], "left")
        .where(100 * F.coalesce("longer", F.lit(0)) < subsumed_percent * F.col("a"))
        .join(words.select("word", "lang", F.col("f").alias("l"), F.col("text").alias("text1")), "word")
        .join(word("next", "r", "text2"), "next")
        .select("lang", F.concat_ws(" ", "text1", "text2").alias("phrase"), "a", "l", "r")
        .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    )
    parts = (
        triples.join(words.select("word", "lang", F.col("f").alias("f1"), F.col("text").alias("text1")), "word")
        .join(word("second", "f2", "text2"), "second")
        .join(word("next", "f3", "text3"), "next")
        .join(pair("word", "second", "f12"), ["word", "second"])
        .join(pair("second", "next", "f23"), ["second", "next"])
        .withColumn("early", _score(F.col("a"), F.col("f1"), F.col("f23")))
        .withColumn("late", _score(F.col("a"), F.col("f12"), F.col("f3")))
    )
    late = F.col("late") < F.col("early")
    cut_triples = parts.select(
        "lang",
        F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"),
        "a",
        F.when(late, F.col("f12")).otherwise(F.col("f1")).alias("l"),
        F.when(late, F.col("f3")).otherwise(F.col("f23")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = free_pairs.unionByName(cut_triples).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, F.col("lang") == F.col("of")).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in the ``documents`` table."""
    return mine_collocations(read_documents(spark, tables_dir))
