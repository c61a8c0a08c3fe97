"""Block-log, pipe-log, postings and triples parsing."""

import os
import tempfile

from pyspark.sql import functions as F

from cfspark.sources.block_log import classify_block_log, quarantine_block_log_lines, read_block_log
from cfspark.sources.piped_log import read_piped_log
from cfspark.sources.postings import item_postings, parse_item_postings, quarantine_posting_lines
from cfspark.sources.tables import read_table
from cfspark.sources.text_lines import read_text_lines
from cfspark.sources.triples import quarantine_rating_triples, read_rating_triples, triples_to_postings


def _lines(spark, text_by_file):
    rows, line_id = [], 0
    for name, lines in text_by_file.items():
        for no, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, line))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def _triples(df):
    return [(r.user_id, r.item_id, r.rating) for r in df.orderBy("file_name", "line_no").collect()]


SAMPLE_LOG = [
    "0|3", "1001\t90\t111\t10:00:00", "1002\t100\t111\t10:01:00", "1003\t80\t111\t10:02:00",
    "1|3", "1001\t90\t222\t11:00:00", "1002\t100\t222\t11:01:00", "1004\t70\t222\t11:02:00",
    "2|2", "1005\t95\t333\t12:00:00", "1006\t80\t333\t12:01:00",
]


def test_sample_block_log(spark):
    rows = read_block_log(_lines(spark, {"a": SAMPLE_LOG})).orderBy("line_no").collect()
    assert [(r.user_id, r.item_id, r.rating, r.day, r.time_of_day, r.seq) for r in rows][:3] == [
        (0, 1001, 90.0, 111, "10:00:00", 1), (0, 1002, 100.0, 111, "10:01:00", 2), (0, 1003, 80.0, 111, "10:02:00", 3)
    ]
    assert len(rows) == 8


def test_malformed_block_logs(spark):
    cases = {
        "junk": (["junk", "1|1", "10 90"], [(1, 10, 90.0)]),
        "bad_count": (["1|x", "10 90", "2|1", "20 80"], [(2, 20, 80.0)]),
        "short_uses_slot": (["1|2", "10", "20 80", "30 70"], [(1, 20, 80.0)]),
        "understated": (["1|1", "10 90", "20 80"], [(1, 10, 90.0)]),
        "zero": (["1|0", "2|1", "20 80"], [(2, 20, 80.0)]),
        "truncated": (["1|3", "10 90"], [(1, 10, 90.0)]),
        "bad_score": (["1|1", "10 abc"], []),
        "overstated": (["1|3", "10 90", "2|1", "20 80"], [(1, 10, 90.0), (2, 20, 80.0)]),
        "padding": (["  1|2 \r", "\t10   90  5 01:02:03\r", "", "11 1e2"], [(1, 10, 90.0)]),
    }
    for name, (lines, expected) in cases.items():
        assert _triples(read_block_log(_lines(spark, {name: lines}))) == expected, name


def test_blocks_never_continue_into_the_next_file(spark):
    df = _lines(spark, {"a": ["1|3", "10 90"], "b": ["20 80", "2|1", "30 70"]})
    assert _triples(read_block_log(df)) == [(1, 10, 90.0), (2, 30, 70.0)]
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine_block_log_lines(df).collect()}
    assert reasons == {("b", 1): "outside_block"}


def test_block_spanning_many_chunks(spark):
    lines = ["7|10"] + [f"{100 + i} {i}" for i in range(10)] + ["junk", "8|2", "5 5", "", "6 6"]
    df = _lines(spark, {"f": lines})
    expected = _triples(read_block_log(df))
    assert _triples(read_block_log(df, chunk_lines=3)) == expected
    assert len(expected) == 11
    q = {r.line_no: r.reason for r in quarantine_block_log_lines(df, chunk_lines=2).collect()}
    assert q == {12: "outside_block", 15: "short", 16: "outside_block"}


def test_chunked_parse_matches_on_tables(spark, mid_dir):
    lines = read_table(spark, mid_dir, "rating_log")
    a = read_block_log(lines).collect()
    b = read_block_log(lines, chunk_lines=64).collect()
    assert sorted(a) == sorted(b)
    kinds = classify_block_log(lines, chunk_lines=100).groupBy("kind").count().collect()
    assert sum(r["count"] for r in kinds) == lines.count()


def test_piped_log(spark):
    lines = ["x | 1 | 2 | 3", "0|2", "550452   |   90   |   5229   |  10:30:00", "323933 | 100 | 5802",
             "1|99", "159248 | 100 | 5802 | 11:27:00", "70896|abc|1|1"]
    rows = read_piped_log(_lines(spark, {"p": lines})).orderBy("line_no").collect()
    assert [(r.user_id, r.item_id, r.rating, r.day, r.time_of_day, r.seq) for r in rows] == [
        (0, 550452, 90.0, 5229, "10:30:00", 1), (1, 159248, 100.0, 5802, "11:27:00", 1)
    ]
    chunked = read_piped_log(_lines(spark, {"p": lines}), chunk_lines=2).orderBy("line_no").collect()
    assert chunked == rows


def test_text_files_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    text_a = "\n".join(SAMPLE_LOG * 200) + "\n"
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write(text_a)
    with open(os.path.join(folder, "b.txt"), "w") as f:
        f.write("20 80\n3|1\n30 70\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_text_lines(spark, folder)
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("a.txt", i + 1): line for i, line in enumerate(SAMPLE_LOG * 200)}
    expected.update({("b.txt", 1): "20 80", ("b.txt", 2): "3|1", ("b.txt", 3): "30 70"})
    assert got == expected


def test_postings_round_trip_and_quarantine(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    lines = item_postings(ratings).select(F.monotonically_increasing_id().alias("line_id"), "line")
    back = parse_item_postings(lines).select("user_id", "item_id", "rating")
    expected = ratings.filter(F.col("rating").isNotNull())
    assert sorted(back.collect()) == sorted(expected.collect())
    posting = read_table(spark, small_dir, "posting_lines")
    good = {r.line_id for r in parse_item_postings(posting).collect()}
    bad = {r.line_id for r in quarantine_posting_lines(posting).collect()}
    assert not good & bad and len(good) + len(bad) == posting.count()


def test_posting_reasons(spark):
    texts = ["", "1 2:3", "1\t2", "1\t2:abc", "1\t2:70.0", " 1\t2:70 \r", "1\t2:3\tx"]
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    reasons = {r.line_id: r.reason for r in quarantine_posting_lines(df).collect()}
    assert reasons == {0: "blank", 1: "no_tab", 2: "no_score", 3: "bad_value", 6: "no_tab"}
    assert {(r.item_id, r.user_id, r.rating) for r in parse_item_postings(df).collect()} == {(1, 2, 70.0)}


def test_triples(spark):
    texts = ["user_id,item_id,rating", "1,10,70.0", "2, 20, 50\r", '3,30,"90"', "4,40,", "5,50,60,123", "", "6,60"]
    df = spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")
    assert {(r.user_id, r.item_id, r.rating) for r in read_rating_triples(df).collect()} == {(1, 10, 70.0), (2, 20, 50.0)}
    assert {r.line_id for r in quarantine_rating_triples(df).collect()} == {0, 3, 4, 5, 6, 7}
    postings = {r.line_id: r.line for r in triples_to_postings(df).collect()}
    assert postings == {1: "10\t1:70.0", 2: "20\t2:50", 3: '30\t3:"90"', 4: "40\t4:"}
