"""Shared lines against a plain version of the rule."""

import collections

import pytest

from cfspark.llm import line_dedup
from conftest import compare_with_sql, tables_dir

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FOOTER = "All rights reserved by the authors"


def key(line):
    return line.strip(" \t\n\v\f\r").translate(FOLD)


def without_shared_lines(docs):
    holders = collections.defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    found = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            line
            for line in lines
            if len(key(line)) < 20 or len(holders[key(line)]) < 3 or doc_id == max(holders[key(line)])
        ]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_sql(spark, scale):
    folder = tables_dir(scale)
    compare_with_sql(line_dedup.document_line_dedup(spark, folder), line_dedup.DOCUMENT_LINE_DEDUP_SQL, folder)


def test_odd_texts(spark):
    # Made-up texts: shared footers in other cases and margins, repeated rows, missing texts and ids.
    docs = [
        (1, f"first\n{FOOTER}\nlast"),
        (2, f"\t{FOOTER.upper()}\r\n\n{FOOTER}"),
        (3, f"{FOOTER}\n"),
        (3, f"{FOOTER}\n"),
        (None, f"{FOOTER}\nrow without an id\nrow without an id"),
        (4, None),
        (5, ""),
        (6, "\n\n"),
        (7, "exactly twenty chars"),
        (8, "exactly twenty chars\nnineteen characters"),
        (9, " exactly twenty chars \nnineteen characters"),
        (10, "nineteen characters"),
        (11, "in two documents only, é😀"),
        (12, "in two documents only, é😀 "),
        (13, "in two documents only, é😀"),
        (14, "a word and " * 40_000 + f"\n{FOOTER}\n" + "x\n" * 50_000),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS line", "2 AS n_lines")
    found = sorted((tuple(row) for row in line_dedup.drop_shared_lines(table).collect()), key=str)
    assert found == without_shared_lines(docs)
    assert line_dedup.drop_shared_lines(table.limit(0)).count() == 0


def test_a_small_filter_changes_no_result(spark, monkeypatch):
    docs = [(i, "\n".join(f"line {i * k % 50} of a longer document" for k in range(40))) for i in range(300)]
    monkeypatch.setattr(line_dedup, "REPEATS_BYTES", 64)
    for range_lines in (1 << 19, 8):
        monkeypatch.setattr(line_dedup, "RANGE_LINES", range_lines)
        found = line_dedup.drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string"))
        assert sorted(map(tuple, found.collect()), key=str) == without_shared_lines(docs)


def test_filter_parts_stay_within_their_bound():
    for n_lines in (0, 1, 1 << 19, (1 << 19) + 1, 10**9, 10**12):
        layout = line_dedup.RepeatFilter.for_lines(n_lines)
        assert n_lines <= line_dedup.RANGE_LINES << layout.range_bits
        assert 1 << (layout.range_bits + layout.part_bits) <= 8 * line_dedup.REPEATS_BYTES
