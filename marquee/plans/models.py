"""ALS model jobs over the keyed rating store."""

from __future__ import annotations

import logging
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import recommend, related, store
from marquee.plans import batch
from marquee.plans.streams import Run
from marquee.session import shared_dir
from marquee.sources.feeds import read_feed

log = logging.getLogger(__name__)
HOLDOUT_BATCH = 7063027200  # first 250 ms batch of 2025-12-15 UTC


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current store cells averaged per (user, movie) pair."""
    cells = store.scan_cells(read_feed(spark, data_dir, "rating_store"))
    return recommend.training_ratings(cells).rows


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, lineage cut: the model jobs
    read their training pairs several times (mean, fit, scoring), and a lost executor
    then re-reads the checkpoint instead of re-running the store scan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def recommendation_job(spark: SparkSession, store_path: str, out_dir: str, k: int = 10) -> dict:
    """Nightly job: read the whole store, fit ALS, publish the best ``k`` movies per user
    and users per movie as a new version of the score tables.

    Both tables are written under a new version folder; the version is appended to the
    ``versions`` log only after both are complete, so readers that follow the log never
    see a half-written version. Rejected store rows are counted and reported.
    """
    cells = store.scan_cells(spark.read.parquet(store_path))
    parsed = recommend.training_ratings(cells)
    training = parsed.rows.persist()
    model = recommend.fit(training)
    version = time.strftime("%Y%m%dT%H%M%S")
    users_path = os.path.join(out_dir, version, "best_movies_per_user")
    movies_path = os.path.join(out_dir, version, "best_users_per_movie")
    recommend.best_movies_per_user(model, k).write.mode("errorifexists").parquet(users_path)
    recommend.best_users_per_movie(model, k).write.mode("errorifexists").parquet(movies_path)
    rejected = parsed.rejects.select(F.count(F.lit(1))).first()[0]
    pairs = training.select(F.count(F.lit(1))).first()[0]
    report = {"version": version, "users": users_path, "movies": movies_path, "rejected": rejected, "pairs": pairs}
    spark.createDataFrame([report]).write.mode("append").parquet(os.path.join(out_dir, "versions"))
    log.info("recommendation tables %s: %d training pairs, %d rejected store rows", version, pairs, rejected)
    training.unpersist()
    return report


def als_recommendation_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The nightly job over the store; returns the published best movies per user."""
    run = Run(spark, "als-job")
    report = recommendation_job(spark, os.path.join(data_dir, "rating_store.parquet"), run.path("scores"), k)
    return spark.read.parquet(report["users"])


def als_movie_audience(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every movie, the users the model scores highest, written as a score table."""
    run = Run(spark, "als-audience")
    training = materialized(training_pairs(spark, data_dir))
    model = recommend.fit(training)
    recommend.best_users_per_movie(model, k).write.mode("errorifexists").parquet(run.path("audience"))
    return spark.read.parquet(run.path("audience"))


def als_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's score for every training pair, next to the pair's averaged rating."""
    training = materialized(training_pairs(spark, data_dir))
    return recommend.score_pairs(recommend.fit(training), training)


def als_holdout_rmse(spark: SparkSession, data_dir: str, cutoff_batch: int = HOLDOUT_BATCH) -> DataFrame:
    """The model's error on pairs written after the cutoff, against the training mean."""
    current = store.current_rows(read_feed(spark, data_dir, "rating_store"))
    sided = current.withColumn("_test", F.col("batch_id") >= cutoff_batch)
    pairs = materialized(recommend.training_ratings(sided, ["_test"]).rows)
    training = pairs.filter(~F.col("_test")).drop("_test")
    test = pairs.filter(F.col("_test")).drop("_test")
    return recommend.holdout_rmse(training, test)


def recommendations_lookup(spark: SparkSession, data_dir: str, k: int = 5, wanted: DataFrame | None = None) -> DataFrame:
    """The best-scored movies per user from a score table, with titles; of ``wanted`` users
    or movies only, when given. The score table here is each training pair's averaged
    rating."""
    scores = training_pairs(spark, data_dir).withColumnRenamed("rating", "score")
    return recommend.top_scored(scores, k, batch.clean_catalog(spark, data_dir), wanted)


def related_movies(spark: SparkSession, data_dir: str, min_shared: int = 3, k: int = 10) -> DataFrame:
    """For every movie, the others liked by the most similar audience."""
    return related.related_movies(materialized(training_pairs(spark, data_dir)), min_shared, k)
