"""Phrases against counts kept in plain dictionaries."""

import collections
import random
import re

import pytest

from cfspark.llm import collocations
from cfspark.llm.storage import read_documents
from conftest import tables_dir

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def strongest_phrases(docs, top=2000, min_count=10):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        longer = collections.Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= min_count:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= min_count and 100 * longer[phrase] < 50 * a:
                cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    docs = read_documents(spark, tables_dir(scale))
    expected = strongest_phrases([(r.lang, r.text) for r in docs.collect()])
    assert sorted(map(tuple, collocations.mine_collocations(docs).collect())) == expected and expected


def test_odd_texts_and_split_stripes(spark, monkeypatch):
    # Made-up texts: missing ones, piece ends, one word over and over, ties, and languages that share words.
    draw = random.Random(3)
    texts = [None, "", " .,; \n", "x " * 30_000, "New York. New York, new york\tNEW YORK"] * 2
    texts += [" ".join(draw.choices(["a", "B", "c.", "dé", "ÀB", "e\n", "f", "the"], k=400)) for _ in range(40)]
    docs = [(draw.choice(["en", "fr", None, ""]), text) for text in texts] + [("en", "same row again here")] * 12
    table = spark.createDataFrame(docs, "lang string, text string").selectExpr("lang", "text", "1 AS n", "2 AS word")
    expected = strongest_phrases(docs, top=50)
    assert sorted(map(tuple, collocations.mine_collocations(table, top=50).collect())) == expected
    monkeypatch.setattr(collocations, "SLOT_BYTES", 5_000)
    split = collocations.mine_collocations(table.repartition(7), top=50)
    assert sorted(map(tuple, split.collect())) == expected
    assert collocations.mine_collocations(table.limit(0)).count() == 0


def test_scores_of_counts_past_64_bits(spark):
    a, left, right = 7_000_000_000_123, 9_000_000_000_001, 8_000_000_000_017
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    score = row.select(collocations._score(row.a, row.l, row.r)).first()[0]
    assert score == 1_000_000 * a * a // (left * right)
