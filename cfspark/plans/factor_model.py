"""Matrix-factorisation jobs: clean the timestamped ratings, train rank-10 ALS,
predict and report the error, grow the data for scaling runs, tune the rank
and regularisation, and recommend from the factors."""

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cfspark.operators.evaluate import rmse as rmse_of
from cfspark.operators.factor_search import best_unseen_items, fold_in_users
from cfspark.operators.factorize import factor_table, fit_als, predict_als, release_models
from cfspark.operators.feed import clean_timed_ratings, first_deliveries, upsert_ratings, valid_feed_ratings
from cfspark.operators.prepare import filter_active_users, normalize_ratings, replicate_ratings
from cfspark.plans.feed import CLEAN_TIMED_RATINGS_SQL, VALID_EVENTS_SQL
from cfspark.plans.workspace import fresh_dir, shared_root
from cfspark.sources.files import read_ratings_csv, read_timed_ratings_csv, write_csv
from cfspark.sources.tables import read_table
from cfspark.sources.versioned import publish_version, read_current

RANK, MAX_ITER, REG = 10, 10, 0.1


def _train_and_report(
    spark: SparkSession, train: DataFrame, user_col: str, item_col: str, rating_col: str, rank=RANK, reg=REG
) -> DataFrame:
    """Fit on ``train`` and report n_rows, the mean-score baseline and training RMSE."""
    shared_root(spark)
    model = fit_als(train, user_col, item_col, rating_col, rank=rank, max_iter=MAX_ITER, reg=reg)
    predicted = predict_als(model, train, user_col, item_col)
    mean = train.agg(F.avg(rating_col)).first()[0]
    err = F.col("prediction").cast("double") - F.col(rating_col)
    base = F.lit(mean) - F.col(rating_col)
    return predicted.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def als_train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed, train rank-10 ALS and report its error on the training rows."""
    cleaned = clean_timed_ratings(read_table(spark, tables_dir, "rating_events")).persist()
    return _train_and_report(spark, cleaned, "UserID", "ItemID", "Rating")


def run_als_train_evaluate_job(
    spark: SparkSession, input_path: str, output_path: str, rank: int = RANK, reg: float = REG, more_than: int = 5
) -> None:
    """Read the timestamped ratings CSV, clean, train and write the error report."""
    cleaned = clean_timed_ratings(read_timed_ratings_csv(spark, input_path), more_than=more_than).persist()
    write_csv(_train_and_report(spark, cleaned, "UserID", "ItemID", "Rating", rank, reg), output_path, single_file=True)


def replicated_als_scale_test(spark: SparkSession, tables_dir: str, copies: int = 2) -> DataFrame:
    """Train on the cleaned feed appended to itself and report the error."""
    cleaned = clean_timed_ratings(read_table(spark, tables_dir, "rating_events"))
    grown = replicate_ratings(cleaned, copies).persist()
    return _train_and_report(spark, grown, "UserID", "ItemID", "Rating")


def run_scale_test_job(
    spark: SparkSession, input_path: str, output_path: str, sizes=(1, 2, 4), rank: int = RANK, reg: float = REG
) -> None:
    """Train on 1, 2, 4... copies of the cleaned data and record, per size, the
    rows, training seconds and training RMSE."""
    cleaned = clean_timed_ratings(read_timed_ratings_csv(spark, input_path)).persist()
    shared_root(spark)
    results = []
    for copies in sizes:
        grown = replicate_ratings(cleaned, copies).persist()
        n_rows = grown.count()
        start = time.perf_counter()
        model = fit_als(grown, "UserID", "ItemID", "Rating", rank=rank, max_iter=MAX_ITER, reg=reg)
        seconds = time.perf_counter() - start
        err = rmse_of(predict_als(model, grown, "UserID", "ItemID"), label="Rating").first()["rmse"]
        results.append((copies, n_rows, seconds, err))
        grown.unpersist()
    report = spark.createDataFrame(results, "copies int, n_rows long, train_seconds double, rmse double")
    write_csv(report, output_path, single_file=True)


def _training_rows(spark, tables_dir, more_than=5):
    ratings = read_table(spark, tables_dir, "ratings").filter(F.col("rating").isNotNull())
    scaled = ratings.select("user_id", "item_id", (F.col("rating") / F.lit(100.0)).alias("rating"))
    return filter_active_users(scaled, more_than)


def _heldout(spark, tables_dir):
    h = read_table(spark, tables_dir, "heldout_ratings")
    return h.select("user_id", "item_id", (F.col("rating") / F.lit(100.0)).alias("rating"))


def _known(heldout: DataFrame, train: DataFrame) -> DataFrame:
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    return heldout.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")


def als_predict_heldout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank-10 ALS trained on the ratings, predicting held-out ratings of known
    users and items: (user_id, item_id, rating / 100, prediction)."""
    shared_root(spark)
    train = _training_rows(spark, tables_dir).persist()
    model = fit_als(train, rank=RANK, max_iter=MAX_ITER, reg=REG)
    known = _known(_heldout(spark, tables_dir), train)
    return predict_als(model, known).select("user_id", "item_id", "rating", "prediction")


def als_heldout_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of rank-10 ALS next to the global-mean baseline."""
    train = _training_rows(spark, tables_dir).persist()
    predicted = als_predict_heldout(spark, tables_dir)
    mean = train.agg(F.avg("rating")).first()[0]
    err = F.col("prediction").cast("double") - F.col("rating")
    base = F.lit(mean) - F.col("rating")
    return predicted.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def als_backtest_by_month(spark: SparkSession, tables_dir: str, first_day: str = "2010-01-01") -> DataFrame:
    """Error of a model trained on ratings made before ``first_day``, per later UTC month.

    Only events whose user and item occur in training are predicted
    (``n_rows`` of ``n_events``); both errors are NULL in months without one.
    """
    shared_root(spark)
    events = valid_feed_ratings(first_deliveries(read_table(spark, tables_dir, "rating_events"))).select(
        "UserID", "ItemID", (F.col("Rating") / F.lit(100.0)).alias("Rating"), "period", "day"
    )
    train = filter_active_users(events.filter(F.col("day") < first_day), 5, "UserID").persist()
    later = events.filter(F.col("day") >= first_day)
    mean = train.agg(F.avg("Rating")).first()[0]
    if mean is None:
        scored = later.withColumn("prediction", F.lit(float("nan")))
    else:
        model = fit_als(train, "UserID", "ItemID", "Rating", rank=RANK, max_iter=MAX_ITER, reg=REG)
        # Events of unknown users and items stay, with NaN, so that one pass counts them too.
        scored = predict_als(model.setColdStartStrategy("nan"), later, "UserID", "ItemID")
    train.unpersist()
    known = ~F.isnan("prediction")
    err = F.col("prediction").cast("double") - F.col("Rating")
    base = F.lit(mean).cast("double") - F.col("Rating")
    return scored.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(known).alias("n_rows"),
        F.sqrt(F.avg(F.when(known, base * base))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.when(known, err * err))).alias("rmse"),
    )


def als_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and item factor vectors of the rank-10 model, one column per factor."""
    shared_root(spark)
    model = fit_als(_training_rows(spark, tables_dir), rank=RANK, max_iter=MAX_ITER, reg=REG)
    return factor_table(model)


def als_recommend_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unseen items per user with the highest predicted rating."""
    shared_root(spark)
    train = _training_rows(spark, tables_dir).persist()
    model = fit_als(train, rank=RANK, max_iter=MAX_ITER, reg=REG)
    seen = read_table(spark, tables_dir, "ratings")
    return best_unseen_items(model.userFactors, model.itemFactors, seen, 10).select("user_id", "item_id", "prediction", "rank")


def lists_for_new_users(ratings: DataFrame, users: DataFrame, items: DataFrame, n: int = 10, reg: float = REG) -> DataFrame:
    """n unseen items for the users whom the model behind ``users`` and ``items`` doesn't know.

    Both are factor tables (id, features).  A new user's vector follows from
    their ratings and the item vectors, so nothing is trained again.  Returns
    (user_id, rank, item_id, prediction, n_ratings); users without a rating of
    a known item get no list.
    """
    new = ratings.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti").persist()
    usable = new.filter(F.col("rating").isNotNull()).withColumn("rating", F.col("rating") / F.lit(100.0))
    vectors = fold_in_users(usable, items, reg).persist()
    lists = best_unseen_items(vectors.select("id", "features"), items, new, n)
    return lists.join(vectors.select(F.col("id").alias("user_id"), "n_ratings"), "user_id").select(
        "user_id", "rank", "item_id", "prediction", "n_ratings"
    )


def _store_factors(model, root: str) -> None:
    publish_version(model.userFactors, os.path.join(root, "users"))
    publish_version(model.itemFactors, os.path.join(root, "items"))


def _stored_factors(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_current(spark, os.path.join(root, side), "id int, features array<float>") for side in ("users", "items")]


def recommend_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unseen items for users who came with the feed, after the factor model was trained."""
    root = fresh_dir(spark, "factors")
    _store_factors(fit_als(_training_rows(spark, tables_dir), rank=RANK, max_iter=MAX_ITER, reg=REG), root)
    events = first_deliveries(read_table(spark, tables_dir, "rating_events"))
    merged = upsert_ratings(read_table(spark, tables_dir, "ratings"), events)
    return lists_for_new_users(merged, *_stored_factors(spark, root))


def run_train_factors_job(spark: SparkSession, ratings_path: str, factors_root: str, more_than: int = 5) -> None:
    """Train the factor model on a ratings CSV and store its vectors as the next version under ``factors_root``."""
    shared_root(spark)
    train = normalize_ratings(read_ratings_csv(spark, ratings_path).filter(F.col("rating").isNotNull()))
    _store_factors(fit_als(filter_active_users(train, more_than), rank=RANK, max_iter=MAX_ITER, reg=REG), factors_root)


def run_recommend_new_users_job(spark: SparkSession, ratings_path: str, factors_root: str, output_path: str, n: int = 10) -> None:
    """Write lists for the users of a ratings CSV whom the stored factors lack, replacing earlier output."""
    shared_root(spark)
    write_csv(lists_for_new_users(read_ratings_csv(spark, ratings_path), *_stored_factors(spark, factors_root), n), output_path)


def evaluate_als_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, relevant_at: float = 60.0) -> DataFrame:
    """Precision, recall and NDCG at 10 of the factor model's ten unseen items
    per user against held-out ratings of at least 60, the ranking side of the
    model evaluation (the neighbour recommender is scored the same way)."""
    from cfspark.operators.evaluate import ranking_metrics

    recs = als_recommend_top10(spark, tables_dir)
    heldout = read_table(spark, tables_dir, "heldout_ratings")
    relevant = heldout.filter(F.col("rating") >= relevant_at).select("user_id", "item_id").distinct()
    m = ranking_metrics(recs.select("user_id", "item_id", "rank"), relevant, k)
    return m.select(
        F.col("precision").alias(f"precision_at_{k}"),
        F.col("recall").alias(f"recall_at_{k}"),
        F.col("ndcg").alias(f"ndcg_at_{k}"),
        "n_users",
    )


TUNING_GRID = {"rank": (5, 10, 20), "reg": (0.03, 0.1, 0.3)}


def als_tune_rank_reg(spark: SparkSession, tables_dir: str, grid=TUNING_GRID) -> DataFrame:
    """Held-out RMSE of every (rank, regularisation) pair of a small grid, with
    the best pair marked ``chosen``."""
    shared_root(spark)
    train = _training_rows(spark, tables_dir).persist()
    known = _known(_heldout(spark, tables_dir), train).persist()
    rows = []
    for rank in grid["rank"]:
        for reg in grid["reg"]:
            model = fit_als(train, rank=rank, max_iter=MAX_ITER, reg=reg)
            r = rmse_of(predict_als(model, known)).first()
            rows.append((rank, float(reg), int(r["n_rows"]), float(r["rmse"])))
            del model
            release_models(spark)
    best = min(rows, key=lambda t: (t[3], t[0], t[1]))
    out = [(rank, reg, n, e, (rank, reg) == (best[0], best[1])) for rank, reg, n, e in rows]
    return spark.createDataFrame(out, "rank int, reg double, n_rows long, rmse double, chosen boolean")


def user_mean_rmse_heldout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting each held-out rating by the user's mean training score."""
    means = read_table(spark, tables_dir, "ratings").groupBy("user_id").agg(F.avg("rating").alias("_m"))
    heldout = read_table(spark, tables_dir, "heldout_ratings")
    err = F.col("rating") - F.col("_m")
    return (
        heldout.join(means, "user_id")
        .filter(F.col("_m").isNotNull())
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))
    )


#: The columns of the monthly backtest that do not depend on the trained model.
BACKTEST_MONTHS_SQL = VALID_EVENTS_SQL + """,
rated AS (SELECT * REPLACE (Rating / 100 AS Rating) FROM valid WHERE Rating BETWEEN 0 AND 100),
early AS (SELECT * FROM rated WHERE rated_at < TIMESTAMP '2010-01-01'),
train AS (SELECT * FROM early WHERE UserID IN (SELECT UserID FROM early GROUP BY 1 HAVING count(*) > 5)),
later AS (
  SELECT period, Rating - (SELECT avg(Rating) FROM train) AS err,
         UserID IN (SELECT UserID FROM train) AND ItemID IN (SELECT ItemID FROM train) AS known
  FROM rated WHERE rated_at >= TIMESTAMP '2010-01-01'
)
SELECT period, count(*) AS n_events, count(*) FILTER (WHERE known) AS n_rows,
       sqrt(avg(err * err) FILTER (WHERE known)) AS baseline_rmse
FROM later GROUP BY period
"""

USER_MEAN_RMSE_HELDOUT_SQL = """
SELECT count(*) AS n_rows, sqrt(avg((h.rating - m.m) * (h.rating - m.m))) AS rmse
FROM heldout_ratings h JOIN (SELECT user_id, avg(rating) AS m FROM ratings GROUP BY user_id) m
  ON h.user_id = m.user_id
WHERE m.m IS NOT NULL
"""

#: Size of the cleaned feed and the error of predicting its mean score.
CLEANED_FEED_SUMMARY_SQL = f"SELECT count(*), stddev_pop(Rating) FROM ({CLEAN_TIMED_RATINGS_SQL})"

#: Held-out ratings of users and items seen in training, with the error of the mean training score.
PREDICTABLE_HELDOUT_SQL = """
WITH scored AS (SELECT user_id, item_id, rating / 100 AS rating FROM ratings WHERE rating IS NOT NULL),
train AS (SELECT * FROM scored WHERE user_id IN (SELECT user_id FROM scored GROUP BY 1 HAVING count(*) > 5))
SELECT user_id, item_id, rating / 100 AS rating, rating / 100 - (SELECT avg(rating) FROM train) AS baseline_error
FROM heldout_ratings
WHERE user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)
"""
