from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_one_of_each_group_and_tokenises_the_mix(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, mid_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        after = docs.count()
        assert 0 < after < before, name
        before = after
    index = corpus_pipeline.run(spark, mid_dir)
    assert index.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert {r.doc_id for r in index.collect()} <= {r.doc_id for r in docs.collect()}


def test_stages_keep_extra_columns_and_take_empty_tables(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    # Made-up columns named like those that the stages add while they work.
    names = ["_row", "_words", "_row_key", "_others", "component_id", "kept", "size", "host"]
    extra = docs.withColumns({name: F.col("doc_id") * 10 + i for i, name in enumerate(names)})
    for name, stage in corpus_pipeline.STAGES[:4]:
        extra = stage(spark, extra, mid_dir)
        assert extra.columns == [*docs.columns, *names], name
        wrong = " or ".join(f"{column} <> doc_id * 10 + {i}" for i, column in enumerate(names))
        assert extra.where(wrong).count() == 0 < extra.count(), name
        assert stage(spark, docs.limit(0), mid_dir).count() == 0, name
