"""Mixing sources to target weights in blocks of fixed length.

The words of each source, in the order of their documents, are cut into blocks
of ``BLOCK_WORDS``.  A source's share of the mix is a number of words, filled
with slots of one block each: slot ``i`` takes the block at place ``i`` of a
pseudorandom permutation of the source's blocks, starting over when all are
used; the last slot takes only the words that are missing.  Every slot draws
its output shard, so a source's counts per shard are multinomial, while their
sum meets its target.  Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.llm.running import with_running_total
from cfspark.llm.storage import ROW_KEY, keeps_other_columns, read_documents, stored, with_row_keys

BLOCK_WORDS = 2048
SHARD_BLOCKS = 1024
#: Sources weigh 1, 2, 3, 1, 2, ... in code-point order; null comes last.
WEIGHT_CYCLE = 3
#: No source is repeated more often than this.
MAX_REPEATS = 3
SEED = 17

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Share out all words by weight, none above ``MAX_REPEATS`` times its source.

    ``sizes`` has ``source`` and ``size``.  Returns one row per source with
    ``source_size`` and ``target``.  What a full source cannot take is shared
    among the others by weight, until no target is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    ranked = with_running_total(sources, None, [F.col("source").isNull(), F.col("source")], "one", "rank")
    ranked = stored(ranked.withColumn("weight", F.col("rank") % WEIGHT_CYCLE + 1), "sources")
    limit = MAX_REPEATS * F.col("source_size")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while total:
        at_limit = limit <= level * F.col("weight")
        row = ranked.agg(
            F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0)),
            F.sum(F.when(~at_limit, F.col("weight"))),
            F.count_if(at_limit),
        ).first()
        if row[2] == full or not row[1]:
            break
        full, level = row[2], (total - row[0]) / row[1]
    target = F.least(limit.cast("double"), F.lit(level) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _same_source(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def plan_slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """All slots of the mix: ``source``, ``block``, ``round``, ``slot``, ``words`` taken, and ``shard``.

    ``round`` counts how often the source has been used up before the slot.
    """
    sources = targets.where("source_size > 0").select(
        "source",
        F.col("source_size").alias("size"),
        F.round("target").cast("long").alias("wanted"),
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
    )
    blocks = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    length = F.least(F.lit(block_words).cast("long"), F.col("size") - F.col("block") * block_words)
    blocks = blocks.withColumn("length", length).withColumn("one", F.lit(1))
    shuffled = [F.xxhash64(F.lit(SEED), "source", "block"), F.col("block")]
    blocks = with_running_total(blocks, "source", shuffled, "length", "before")
    rounds = F.floor(F.col("wanted") / F.col("size"))
    slots = blocks.withColumn("round", F.explode(F.sequence(F.lit(0).cast("long"), rounds)))
    missing = F.col("wanted") - F.col("round") * F.col("size") - F.col("before")
    slots = slots.withColumn("words", F.least("length", missing)).where("words > 0")
    total = targets.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(total / block_words / SHARD_BLOCKS))
    place = F.col("round") * F.col("blocks") + F.floor(F.col("before") / block_words)
    shard = F.pmod(F.xxhash64(F.lit(SEED + 1), "source", "round", "block"), F.lit(shards))
    return slots.select("source", "block", "round", place.alias("slot"), "words", shard.alias("shard"))


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Decide how many words of which documents a mix of all sources takes.

    Returns two tables.  The first has a row per row of ``docs``: ``doc_id``,
    ``size`` in words, ``source_size``, the source's ``target`` and ``taken``,
    the words that the mix takes, repeats counted.  The second has a row per
    stretch of a document in a slot: ``ROW_KEY`` (that of ``docs`` if it has
    one), ``round``, ``first`` word and
    number of ``words``.  A null text has no words, a null source is a source
    of its own, and null or repeated ids are kept apart by their place.
    Reruns give the same mix.
    """
    row_key = F.col(ROW_KEY) if ROW_KEY in docs.columns else F.monotonically_increasing_id()
    sizes = docs.select(
        row_key.alias(ROW_KEY),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("text").alias("content"),
    )
    order = [F.col("doc_id"), F.col("content"), F.col("size")]
    sizes = stored(with_running_total(sizes, "source", order, "size", "start"), "sizes")
    targets = stored(source_targets(sizes), "targets")
    slots = plan_slots(targets, block_words).withColumnRenamed("source", "mixed")

    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = sizes.where("size > 0").withColumn("piece", F.explode(F.sequence(first, last)))
    begin = F.greatest("start", F.col("piece") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("piece") * block_words + F.col("words"))
    stretches = stored(
        pieces.join(slots, _same_source("source", "mixed") & (F.col("piece") == F.col("block")))
        .select(ROW_KEY, "source", "start", "round", (begin - F.col("start")).alias("first"), (end - begin).alias("words"))
        .where("words > 0"),
        "stretches",
    )
    taken = stretches.groupBy(F.col("source").alias("mixed"), F.col("start").alias("at")).agg(F.sum("words").alias("taken"))
    per_document = (
        sizes.join(taken, _same_source("source", "mixed") & (F.col("start") == F.col("at")) & (F.col("size") > 0), "left")
        .drop("mixed")
        .join(targets.withColumnRenamed("source", "mixed"), _same_source("source", "mixed"))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
    )
    return per_document, stretches


@keeps_other_columns
def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus with the columns of ``docs``.

    A document appears once for each round in which slots take words of it,
    whole or as the stretches taken, joined in order.  ``n_chars`` follows the
    text where there is such a column.
    """
    rows = with_row_keys(docs)
    rounds = mix_sources(rows)[1].groupBy(ROW_KEY, "round").agg(
        F.sum("words").alias("_words"), F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_stretches")
    )
    mixed = rows.join(rounds.drop("round"), ROW_KEY)
    words = F.regexp_extract_all("text", F.lit(f"({_WORD})"), F.lit(1))
    cut = F.array_join(
        F.flatten(F.transform("_stretches", lambda s: F.slice(words, (s["first"] + 1).cast("int"), s["words"].cast("int")))), " "
    )
    whole = F.col("_words") == F.regexp_count("text", F.lit(_WORD))
    mixed = mixed.withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of the whole ``documents`` table takes of each document."""
    return mix_sources(read_documents(spark, tables_dir))[0]
