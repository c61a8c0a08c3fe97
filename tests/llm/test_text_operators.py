"""Operators on whole texts against plain per-document versions of their rules."""

import collections
import hashlib
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from cfspark.llm import (
    benchmark_leaks,
    bilinear,
    language_model,
    licenses,
    personal_data,
    quality_classifier,
    quality_rules,
    rans,
    source_mix,
    token_counts,
    token_files,
)
from cfspark.llm.storage import read_documents
from cfspark.llm.tokens import default_tokenizer
from cfspark.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up texts with every kind of oddity that the operators must take.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a b",
    "é😀 +1 (743) 555-3824 and +1 2 +12345678901234567",
    "a@b.com_x@y.org a@b.c..d a@@b.c",
    "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 12",
    "same line\nsame line\n\nsame line\r\n x x x x",
    "a<|endoftext|>b <|ENDOFTEXT|> don't İΣ 12.5 x y z\x1cz",
    "1" * 50000,
    "word " * 5000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, f"s{i % 3}" if i % 4 else None, 1) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def texts(df):
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def passes_luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def personal_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [
        (m.start(), k, kind, m.end())
        for k, (kind, pattern, check) in enumerate(rules)
        for m in re.finditer(pattern, text)
        if check(m[0])
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_personal_data_has_all_checked_formats(spark, odd, mid_dir, table):
    docs = odd.where("doc_id <> 10") if table == "odd" else read_documents(spark, mid_dir)
    expected = {i: personal_spans(t) for i, t in texts(docs).items()}
    for i, row in rows_of(personal_data.find_personal_data(docs)).items():
        assert row.base_sha256 == hashlib.sha256(expected[i].encode()).hexdigest()
        assert set(filter(None, expected[i].split(","))) <= set(row.spans.split(","))
        assert row.n_email == expected[i].count("email:") and row.n_phone == expected[i].count("phone:")


def test_patterns_find_phone_numbers_without_country_code(spark):
    # Made-up numbers behind the words of a contact line.
    rows = [(i, f"text {i} please call us: +1 (555) 010-{1000 + i} today") for i in range(20)]
    rows += [(99, "please call us: (555) 010-7777 today"), (98, "lot size was (555) 010-7777 today")]
    found = rows_of(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[99].spans == "phone:16:30" and found[99].n_phone == 0
    assert found[98].spans == ""


def test_patterns_learn_from_numbers_that_other_patterns_found(spark):
    # Made-up numbers: "reach me" stands before checked ones too, "office line" only before those found there.
    rows = [(i, f"text {i} please reach me: +1 (555) 010-{1000 + i} today") for i in range(20)]
    local = [f"(555) 020-{3000 + i}" for i in range(8)]
    rows += [(100 + i, f"please reach me: {number} today") for i, number in enumerate(local)]
    rows += [(200 + i, f"the office line {number} is busy") for i, number in enumerate(local)]
    rows += [(300, "the office line (555) 030-4444 is busy"), (301, "the lot size (555) 030-4444 is odd")]
    found = rows_of(personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[300].spans == "phone:16:30" and found[301].spans == ""


def test_a_table_of_numbers_takes_seconds(spark):
    text = ",".join(str(10 + i % 90) for i in range(100_000)) + " 10.0.0.1"
    start = time.perf_counter()
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.spans == f"ip:{len(text) - 8}:{len(text)}" and time.perf_counter() - start < 60


def quality(text):
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(covered), failed


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_quality_measures(spark, odd, mid_dir, table):
    docs = odd if table == "odd" else read_documents(spark, mid_dir)
    found = rows_of(quality_rules.judge_quality(docs))
    assert {i: tuple(r)[1:7] for i, r in found.items()} == {i: quality(t) for i, t in texts(docs).items()}
    assert not any(r.kept and r.base_failed for r in found.values())


def test_a_rule_failure_counts_only_on_a_bad_host(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), " ".join(f"##{i}##" for i in range(80))
    rows = [(i, good, "clean") for i in range(400)] + [(400, bad, "clean")]
    rows += [(500 + i, bad if i % 2 else good, "dirty") for i in range(400)]
    kept = {i for i, r in rows_of(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))).items() if r.kept}
    assert kept == {*range(401), *range(500, 900, 2)}


def test_base_scores_and_a_better_model_on_held_out_texts(spark, mid_dir):
    docs = read_documents(spark, mid_dir)
    tokens = {i: [*WORD.findall(t.translate(FOLD)), None] for i, t in texts(docs).items()}
    counts = collections.Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    total = sum(counts.values())
    found = rows_of(language_model.score_texts(docs))
    for i, row in found.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert (row.n_tokens, row.train_tokens) == (len(tokens[i]), total)
        assert row.n_known == sum(counts[w] > 0 for w in tokens[i])
        assert math.isclose(row.base_score, base, rel_tol=1e-6)
    held_out = [r for r in found.values() if r.held_out]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.06


def test_word_probabilities_sum_to_one():
    counts = np.sort(np.random.default_rng(1).geometric(0.02, 900))[::-1]
    model_words = int((counts >= language_model.MIN_COUNT).sum()) - language_model.OWN_CLASSES
    total, distinct = int(counts.sum()) + 40 + 25, len(counts) + 1 + 20  # 20 more words occur 25 times, held by no task.
    words = language_model.Vocabulary(np.arange(1, 901), counts, np.arange(model_words) % 7, 40, total, distinct)
    model = bilinear.Bilinear.start(words.shares)
    classes = np.arange(len(words.shares))
    for before, last in ((0, 1), (words.end, words.other), (260, 3)):
        context = np.full(len(classes), before), np.full(len(classes), last)
        by_class = np.exp(model.log_probability(*context, classes, model.log_constants()))
        held = (by_class[words.classes] * 10**words.inside).sum() + by_class[words.end]
        # Words that no task holds, and the share of unseen ones.
        others = by_class[words.other] * (25 + language_model.SMOOTHING * (20 + 1)) / words.other_denominator
        assert math.isclose(held + others, 1, rel_tol=1e-4)


def test_licences(spark, odd, mid_dir):
    docs = read_documents(spark, mid_dir)
    notice = re.compile(r"(?m)^(Licensed under|Released under the MIT|This work is licensed)")
    assert {*rows_of(licenses.find_licences(docs))} == {i for i, t in texts(docs).items() if notice.search(t)}
    assert licenses.find_licences(odd).count() == 0


def test_licences_inside_other_words_equal_a_search_of_all_windows(spark):
    # Made-up sentences around the wording of real notices.
    notices = {
        "This project is released under the MIT License, see the LICENSE file.": {"MIT"},
        "All of it is licensed under CC BY 4.0. Enjoy": {"CC-BY-4.0"},
        "Photos: licensed under CC BY-NC 4.0, by us": {"CC-BY-NC-4.0"},
        "Note: this work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "the the license under the license of the general public of version 3": set(),
        "/* " + licenses.TEMPLATES[1][1].replace("\n", "\n * ") + " */ int main() {}": {"Apache-2.0"},
    }
    pairs = lambda words: {*zip(words, words[1:])}
    split = lambda text: re.findall("[a-z0-9]+", text.lower())
    rows = licenses.find_licences(spark.createDataFrame(enumerate(notices), "doc_id long, text string")).collect()
    for i, (text, names) in enumerate(notices.items()):
        found = {r.licence: r for r in rows if r.doc_id == i}
        assert {*found} == names
        words = split(text)
        for name, row in found.items():
            best = 0
            for template in (pairs(split(t)) for n, t in licenses.TEMPLATES if n == name):
                for a in range(len(words)):
                    for b in range(a + 2, len(words) + 1):
                        window = pairs(words[a:b])
                        best = max(best, 2 * len(window & template) / (len(window) + len(template)))
            assert math.isclose(row.dice, best)
            assert split(text.encode()[row.start_byte : row.end_byte].decode())


def test_benchmark_items_with_few_edits_are_found(spark, mid_dir):
    draw, benchmark = random.Random(1), read_table(spark, mid_dir, "benchmark")
    rows = []
    for item in benchmark.collect():
        edited = list(item.text)
        for _ in range(len(item.text) * 3 // 100):
            edited[draw.randrange(len(edited))] = "z"
        rows.append((item.item_id, "lorem ipsum " * draw.randrange(9) + "".join(edited) + " and more"))
        rows.append((1000 + item.item_id, "only nine words: " + " ".join(item.text.split()[:9])))
        rows.append((2000 + item.item_id, "only a part: " + " ".join(item.text.split()[:13]) + " and more"))
    found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    found = found.collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 1000) for i, _ in rows if i // 1000 != 1}
    assert all(r.share == 1 for r in found if r.doc_id < 1000)
    longest = max(benchmark.collect(), key=lambda item: len(item.text))
    part = " ".join(longest.text.split()[:13])
    share = next(r.share for r in found if r.doc_id == 2000 + longest.item_id)
    assert 0 <= share * len(longest.text) - len(part) <= 6  # The edits allowed can reach past the quote.


def test_rows_with_null_or_shared_ids_are_dropped_one_by_one(spark, mid_dir):
    item = max(read_table(spark, mid_dir, "benchmark").collect(), key=lambda item: len(item.text)).text
    clean = [" ".join(f"{c}{i}" for i in range(80)) for c in "ab"]
    for bad, drop in ((item, benchmark_leaks.drop_leaked), ("too short", quality_rules.drop_low_quality)):
        rows = [(None, clean[0], "s"), (None, bad, "s"), (7, clean[1], "s"), (7, bad, "s")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        assert sorted(r.text for r in drop(spark, docs, mid_dir).collect()) == clean


def test_mix_meets_targets_and_repeats_nothing_too_often(spark, odd, mid_dir):
    for docs in (odd, read_documents(spark, mid_dir)):
        mixed = source_mix.mix_sources(docs)[0].collect()
        again = source_mix.mix_sources(docs)[0].collect()
        assert sorted(mixed) == sorted(again)
        taken, source = collections.Counter(), {r.doc_id: r.source for r in docs.collect()}
        for row in mixed:
            assert row.taken <= 3 * row.size
            taken[source[row.doc_id]] += row.taken
        assert all(abs(taken[source[r.doc_id]] - r.target) <= 1 for r in mixed)
        assert abs(sum(taken.values()) - sum(r.size for r in mixed)) <= len(taken)


def test_repeated_rows_are_mixed_once_each(spark):
    rows = [(1, "a b c d", "x")] * 20 + [(2, "e f g h", "y")] * 20
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = sum(r.taken for r in source_mix.mix_sources(docs)[0].collect())
    mixed = source_mix.mix_documents(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in mixed) == taken == 160


def test_quality_classifier_on_held_out_labels(spark, mid_dir):
    labels = read_table(spark, mid_dir, "labels")
    scores = rows_of(quality_classifier.score_quality(read_documents(spark, mid_dir), labels))
    held_out = [(scores[r.doc_id], r.quality) for r in labels.collect() if scores[r.doc_id].held_out]
    assert np.mean([s.predicted == quality for s, quality in held_out]) > 0.95


@pytest.mark.parametrize("table", ["odd", "documents"])
def test_token_files_and_counts_equal_the_library(spark, odd, mid_dir, tmp_path, table):
    from tokenizers import Tokenizer

    docs = odd if table == "odd" else read_documents(spark, mid_dir)
    path = default_tokenizer("word_bpe_49k.json")
    tokenizer, start, files, counts = Tokenizer.from_file(path), 0, [], {}
    for i, text in sorted(texts(docs).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        counts[i] = (len(text.encode()), len(ids), len(ids) > 2048)
        data = np.array([*ids, token_files.END_ID], dtype="<u4").tobytes()
        files.append((i, start, len(ids) + 1, zlib.crc32(data)))
        start += len(ids) + 1
    segments = token_files.write_token_files(docs, path)
    assert sorted(map(tuple, token_files.read_token_files(segments).collect())) == files
    cache = os.path.join(tmp_path, "cache")
    for _ in range(2):
        found = token_counts.token_counts(docs, path, cache)
        assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == counts
        assert spark.read.parquet(cache).count() == spark.read.parquet(cache).distinct().count() <= len(counts)


def test_a_cache_with_repeated_rows_repeats_no_document(spark, odd, tmp_path):
    path, cache = default_tokenizer("word_bpe_49k.json"), os.path.join(tmp_path, "cache")
    first = sorted(token_counts.token_counts(odd, path, cache).collect(), key=str)
    spark.createDataFrame(spark.read.parquet(cache).collect()).write.mode("append").parquet(cache)
    assert sorted(token_counts.token_counts(odd, path, cache).collect(), key=str) == first


def test_range_coder_round_trip_and_damage():
    draw = np.random.default_rng(2)
    for n in (1, 5, rans.LANES, 700_001):
        ids = np.minimum(draw.geometric(0.01, n), 49000).astype(np.uint32)
        table = rans.frequency_table(ids)
        assert table.sum() == 1 << rans.SCALE_BITS
        block = rans.encode_block(ids, table)
        for checkpoint in range(len(block.places)):
            rest = ids[checkpoint * rans.CHECKPOINT_STEPS * rans.LANES :]
            assert (rans.decode_block(block, table, rans.slot_ids(table), checkpoint) == rest).all()
    block.words = block.words[:-1] + b"?"
    with pytest.raises(ValueError, match="checksum"):
        rans.decode_block(block, table, rans.slot_ids(table))


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    for operator in (
        personal_data.find_personal_data,
        quality_rules.judge_quality,
        language_model.score_texts,
        licenses.find_licences,
        lambda docs: source_mix.mix_sources(docs)[0],
        lambda docs: token_files.read_token_files(token_files.write_token_files(docs, default_tokenizer("word_bpe_49k.json"))),
    ):
        assert operator(none).count() == 0
