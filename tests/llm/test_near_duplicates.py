import itertools
import random
import re

from cfspark.llm import near_duplicates
from cfspark.llm.near_duplicates import drop_near_duplicates, duplicate_groups, near_duplicate_groups
from cfspark.llm.storage import read_documents

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows, percent=85):
    """Component of every document by comparing all pairs."""
    sets = {i: shingles(text) for i, text in rows}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((root(a), root(b)))
            component[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark, mid_dir):
    rows = [(r.doc_id, r.text) for r in read_documents(spark, mid_dir).select("doc_id", "text").collect()]
    assert found(near_duplicate_groups(spark, mid_dir)) == brute_force(rows)


def test_removal_links_from_four_fifths_on(spark, mid_dir):
    docs = read_documents(spark, mid_dir)
    expected = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], percent=80)
    kept = [r.doc_id for r in drop_near_duplicates(spark, docs, mid_dir).select("doc_id").collect()]
    assert sorted(kept) == sorted(i for i, (_, _, stays) in expected.items() if stays)


def test_chains_edited_copies_and_odd_texts(spark):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows, text = [], [draw.choice(words) for _ in range(200)]
    for i in range(60):
        rows.append((i, " ".join(text)))
        text = list(text)
        text[draw.randrange(200)] = draw.choice(words)
    rows += [(100, None), (101, ""), (102, "one two"), (103, "ONE\ttwo"), (104, "two one"), (105, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(duplicate_groups(docs)) == brute_force(rows)


def test_removal_keeps_one_of_repeated_rows(spark):
    rows = [(7, "one two three four five six")] * 5 + [(None, "other words that are said only here")] * 3 + [(7, "")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in spark.createDataFrame(sorted(set(rows), key=str), kept.schema).collect())


def test_extra_columns_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d e f", 1, 2), (5, "a b c d e f", 3, 4), (4, "A b c d e f", 5, 6)],
        "doc_id long, text string, bucket int, rep int",
    )
    rows = {(r.doc_id, r.component_id, r.kept) for r in duplicate_groups(docs).collect()}
    assert rows == {(None, None, True), (5, 4, False), (4, 4, True)}
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [4]
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_close_copies_below_the_threshold_are_sent_once_each(spark, monkeypatch):
    draw, sent = random.Random(4), []
    form = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(150):
        text = list(form)
        for at in draw.sample(range(400), 8 if i % 10 else 3):
            text[at] = f"x{i}-{at}"
        rows.append((i, " ".join(text)))
    whole = near_duplicates.stored

    def noted(df, purpose):
        result = whole(df, purpose)
        sent.extend([result.count()] * (purpose == "full-sets"))
        return result

    monkeypatch.setattr(near_duplicates, "stored", noted)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 40)
    assert found(duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)
    assert 0 < sent[0] <= len(rows)
