"""The path-based jobs: write outputs, read them back, rerun replaces them."""

import os
import tempfile

from cfspark.plans import conversion
from cfspark.schemas import RATINGS


def _rows(df):
    return sorted(((r.user_id, r.item_id, -1.0 if r.rating is None else r.rating) for r in df.collect()))


def _dir():
    return tempfile.mkdtemp(prefix="job-")


def test_block_log_job_reads_text_files(spark):
    work = _dir()
    logs = os.path.join(work, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "a.txt"), "w") as f:
        f.write("1|2\n10 90 5 10:00:00\n20 abc\n")
    with open(os.path.join(logs, "b.txt"), "w") as f:
        f.write("30 70\n2|1\n40\t80\t6\t11:00:00\n")
    out, bad = os.path.join(work, "ratings"), os.path.join(work, "bad")
    conversion.run_convert_block_log_job(spark, logs, out, bad)
    got = sorted((r.user_id, r.item_id, r.rating) for r in spark.read.schema(RATINGS).option("header", True).csv(out).collect())
    assert got == [(1, 10, 90.0), (2, 40, 80.0)]
    reasons = sorted(r.reason for r in spark.read.option("header", True).csv(bad).collect())
    assert reasons == ["bad_value", "outside_block"]


def _text(path):
    lines = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as f:
                lines += f.read().splitlines()
    return sorted(lines)


def test_triples_jobs_replace_their_output(spark):
    work = _dir()
    source, ratings, bad, postings = (os.path.join(work, name) for name in ("triples", "ratings", "bad", "postings"))
    os.makedirs(source)
    with open(os.path.join(source, "a.csv"), "w") as f:
        f.write("1,10,90\n2, 10 ,80\n3,20\n")
    for _ in range(2):
        conversion.run_triples_job(spark, source, ratings, bad)
        conversion.run_map_triples_job(spark, source, postings)
    assert _text(ratings)[:2] == ["1,10,90.0", "2,10,80.0"] and set(_text(ratings)[2:]) == {"user_id,item_id,rating"}
    assert len([line for line in _text(bad) if "3,20" in line]) == 1
    assert _text(postings) == ["10\t1:90", "10\t2:80"]
