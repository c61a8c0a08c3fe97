"""Command-line entry points for the batch and streaming jobs.

Run with ``spark-submit`` (shipping the package with ``--py-files``) or
locally with ``python -m cfspark.plans.cli``, for example::

    spark-submit --py-files cfspark.zip cfspark/plans/cli.py neighbors \\
        --ratings ratings.csv --output neighbors --metric centered --lo 50 --hi 1000 --k 25

Every job reads with declared schemas and replaces earlier output.  The
session comes from the submit configuration; streaming jobs and ALS keep
their state under ``spark.checkpoint.dir``.
"""

import argparse

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cfspark")
    sub = p.add_subparsers(dest="job", required=True)

    n = sub.add_parser("neighbors", help="build a top-k neighbour graph from a ratings CSV")
    n.add_argument("--ratings", required=True)
    n.add_argument("--output", required=True)
    n.add_argument("--metric", choices=["centered", "corated"], default="centered")
    n.add_argument("--lo", type=int, default=50)
    n.add_argument("--hi", type=int, default=1000)
    n.add_argument("--k", type=int, default=25)
    n.add_argument("--symmetric", action="store_true")
    n.add_argument("--min-overlap", type=int, default=1)

    r = sub.add_parser("recommend", help="recommend unseen items from a saved neighbour graph")
    r.add_argument("--ratings", required=True)
    r.add_argument("--neighbors", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--n", type=int, default=10)
    r.add_argument("--symmetric", action="store_true")
    r.add_argument("--denominator", choices=["signed", "abs"], default="signed")

    sr = sub.add_parser("similarity-and-recommend", help="both cluster steps end to end")
    sr.add_argument("--ratings", required=True)
    sr.add_argument("--neighbors-output", required=True)
    sr.add_argument("--output", required=True)
    sr.add_argument("--lo", type=int, default=50)
    sr.add_argument("--hi", type=int, default=1000)
    sr.add_argument("--k", type=int, default=25)
    sr.add_argument("--n", type=int, default=10)

    c = sub.add_parser("convert-log", help="convert block-log text files into a ratings CSV")
    c.add_argument("--input", required=True)
    c.add_argument("--output", required=True)
    c.add_argument("--quarantine")
    c.add_argument("--piped", action="store_true")

    x = sub.add_parser("load-exact-blocks", help="ratings of a pipe log's exact blocks; a report of broken ones")
    x.add_argument("--input", required=True)
    x.add_argument("--output", required=True)
    x.add_argument("--report", required=True)
    x.add_argument("--strict", action="store_true", help="fail when any block is broken")

    ra = sub.add_parser("recommend-all", help="n unseen items for every user, filled up with popular ones")
    ra.add_argument("--ratings", required=True)
    ra.add_argument("--neighbors", required=True)
    ra.add_argument("--output", required=True)
    ra.add_argument("--n", type=int, default=10)

    rf = sub.add_parser("refresh", help="merge feed events, recommend again and list what changed")
    rf.add_argument("--ratings", required=True)
    rf.add_argument("--events", required=True)
    rf.add_argument("--neighbors", required=True)
    rf.add_argument("--merged-output", required=True)
    rf.add_argument("--output", required=True)
    rf.add_argument("--changes-output", required=True)
    rf.add_argument("--n", type=int, default=10)

    rn = sub.add_parser("refresh-neighbors", help="merge feed events and update a stored neighbour graph by what changed")
    rn.add_argument("--ratings", required=True)
    rn.add_argument("--events", required=True)
    rn.add_argument("--graph", required=True, help="folder of the stored graph; built at the first run")
    rn.add_argument("--merged-output", required=True)
    rn.add_argument("--output", required=True)
    rn.add_argument("--changes-output", required=True)

    tf = sub.add_parser("train-factors", help="train the factor model and store its vectors")
    tf.add_argument("--ratings", required=True)
    tf.add_argument("--factors", required=True)

    nu = sub.add_parser("recommend-new", help="unseen items for users whom the stored factors lack")
    nu.add_argument("--ratings", required=True)
    nu.add_argument("--factors", required=True)
    nu.add_argument("--output", required=True)
    nu.add_argument("--n", type=int, default=10)

    t = sub.add_parser("triples", help="decode user,item,score files; undecodable lines to a quarantine")
    t.add_argument("--input", required=True)
    t.add_argument("--output", required=True)
    t.add_argument("--quarantine", required=True)

    m = sub.add_parser("map-triples", help="re-key user,item,score files as item postings")
    m.add_argument("--input", required=True)
    m.add_argument("--output", required=True)

    pc = sub.add_parser("postings-cosine", help="item postings and full-norm cosine pairs as text")
    pc.add_argument("--ratings", required=True)
    pc.add_argument("--postings-output", required=True)
    pc.add_argument("--output", required=True)
    pc.add_argument("--lo", type=int, default=50)
    pc.add_argument("--hi", type=int, default=1000)

    e = sub.add_parser("export-similarity", help="saved graph as TSV lines or sentences")
    e.add_argument("--neighbors", required=True)
    e.add_argument("--output", required=True)
    e.add_argument("--style", choices=["tsv", "sentences"], default="tsv")

    cl = sub.add_parser("clean", help="the factorisation job's cleaned training table")
    cl.add_argument("--input", required=True)
    cl.add_argument("--output", required=True)
    cl.add_argument("--more-than", type=int, default=5)

    q = sub.add_parser("quarantine-ratings", help="split ratings into valid rows and a quarantine")
    q.add_argument("--ratings", required=True)
    q.add_argument("--output", required=True)
    q.add_argument("--quarantine", required=True)

    a = sub.add_parser("als", help="clean, train rank-k ALS and report training error")
    a.add_argument("--input", required=True)
    a.add_argument("--output", required=True)
    a.add_argument("--rank", type=int, default=10)
    a.add_argument("--reg", type=float, default=0.1)

    s = sub.add_parser("scale-test", help="ALS training time and error on growing copies of the data")
    s.add_argument("--input", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--sizes", default="1,2,4")

    u = sub.add_parser("upsert", help="merge feed events into a versioned ratings table")
    u.add_argument("--ratings-root", required=True)
    u.add_argument("--events", required=True)

    i = sub.add_parser("ingest-stream", help="stream the feed into the current-ratings table")
    i.add_argument("--source", required=True)
    i.add_argument("--state", required=True)
    i.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"cfspark-{args.job}").getOrCreate()
    from cfspark.plans import conversion, factor_model, feed, neighbor_refresh, neighbors, profiles, recommendations, serving
    from cfspark.streaming import feed_stream

    if args.job == "neighbors":
        neighbors.run_neighbors_job(
            spark, args.ratings, args.output, args.metric, args.lo, args.hi, args.k, args.symmetric, args.min_overlap
        )
    elif args.job == "recommend":
        recommendations.run_recommend_job(
            spark, args.ratings, args.neighbors, args.output, args.n, args.symmetric, args.denominator
        )
    elif args.job == "similarity-and-recommend":
        recommendations.run_similarity_and_recommend_job(
            spark, args.ratings, args.neighbors_output, args.output, args.lo, args.hi, args.k, args.n
        )
    elif args.job == "convert-log":
        conversion.run_convert_block_log_job(spark, args.input, args.output, args.quarantine, args.piped)
    elif args.job == "load-exact-blocks":
        conversion.run_load_exact_blocks_job(spark, args.input, args.output, args.report, args.strict)
    elif args.job == "recommend-all":
        serving.run_recommend_all_job(spark, args.ratings, args.neighbors, args.output, args.n)
    elif args.job == "refresh":
        serving.run_refresh_job(
            spark, args.ratings, args.events, args.neighbors, args.merged_output, args.output, args.changes_output, args.n
        )
    elif args.job == "refresh-neighbors":
        neighbor_refresh.run_refresh_neighbors_job(
            spark, args.ratings, args.events, args.graph, args.merged_output, args.output, args.changes_output
        )
    elif args.job == "train-factors":
        factor_model.run_train_factors_job(spark, args.ratings, args.factors)
    elif args.job == "recommend-new":
        factor_model.run_recommend_new_users_job(spark, args.ratings, args.factors, args.output, args.n)
    elif args.job == "triples":
        conversion.run_triples_job(spark, args.input, args.output, args.quarantine)
    elif args.job == "map-triples":
        conversion.run_map_triples_job(spark, args.input, args.output)
    elif args.job == "postings-cosine":
        neighbors.run_postings_cosine_job(spark, args.ratings, args.postings_output, args.output, args.lo, args.hi)
    elif args.job == "export-similarity":
        recommendations.run_export_similarity_job(spark, args.neighbors, args.output, args.style)
    elif args.job == "clean":
        feed.run_clean_timed_ratings_job(spark, args.input, args.output, args.more_than)
    elif args.job == "quarantine-ratings":
        profiles.run_quarantine_ratings_job(spark, args.ratings, args.output, args.quarantine)
    elif args.job == "als":
        factor_model.run_als_train_evaluate_job(spark, args.input, args.output, args.rank, args.reg)
    elif args.job == "scale-test":
        sizes = tuple(int(x) for x in args.sizes.split(","))
        factor_model.run_scale_test_job(spark, args.input, args.output, sizes)
    elif args.job == "upsert":
        feed.run_upsert_job(spark, args.ratings_root, args.events)
    elif args.job == "ingest-stream":
        query = feed_stream.start_ingest(spark, args.source, args.state, available_now=not args.continuous)
        query.awaitTermination()


if __name__ == "__main__":
    main()
