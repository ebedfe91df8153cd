"""ALS recommendations over the keyed rating store.

Training ratings are the store's current cells whose user and movie ids are plain
digits fitting a 32-bit integer and whose rating is finite; repeated ratings of one
pair are averaged. MLlib's ALS factors the rating matrix in blocks spread over the
cluster, so a very active user does not land in one task. The best movies and users are
found exactly, without scoring every pair.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.codecs import is_finite
from marquee.operators import Parsed, split_parsed
from marquee.operators.best_matches import best_matches
from marquee.session import checked_broadcast, shared_dir

PLAIN_DIGITS = r"^[0-9]+\z"
INT_MAX = 2**31 - 1


def _plain_int(text) -> F.Column:
    value = F.when(text.rlike(PLAIN_DIGITS), text.try_cast("bigint"))
    return F.when(value <= INT_MAX, value.cast("int"))


def training_ratings(cells: DataFrame, group: list[str] | None = None) -> Parsed:
    """Valid store cells averaged per (user, movie) pair, with the rejected cells.

    ``cells`` holds ``uid, mid, rt`` and any ``group`` columns, which are kept in the
    pair key (for example a train/test side)."""
    group = group or []
    typed = cells.select(
        *group,
        "uid",
        "mid",
        "rt",
        _plain_int(F.col("uid")).alias("userId"),
        _plain_int(F.col("mid")).alias("movieId"),
    )
    ok = F.col("userId").isNotNull() & F.col("movieId").isNotNull() & is_finite(F.col("rt"))
    flagged = typed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    split = split_parsed(flagged, "_ok", group, ["userId", "movieId", "rt"], ("uid", "mid", "rt"))
    pairs = split.rows.groupBy(*group, "userId", "movieId").agg(F.avg(F.col("rt").cast("double")).alias("rating"))
    return Parsed(pairs, split.rejects)


class RatingModel(NamedTuple):
    """ALS factors of mean-centred ratings, and the mean to add back to a score."""

    factors: ALSModel
    mean: float


def fit(
    training: DataFrame, rank: int = 10, max_iter: int = 10, reg_param: float = 0.5, seed: int = 42
) -> RatingModel:
    """Fit ALS on ratings centred on their global mean.

    ALS has no bias term, so regularization pulls the factors towards a score of 0;
    centring makes it pull towards the mean rating instead, which is what a sparse
    user or movie should be predicted."""
    shared_dir(training.sparkSession)  # ALS checkpoints its factors there every 10 iterations
    mean = training.select(F.avg("rating")).first()[0] or 0.0
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        seed=seed,
        userCol="userId",
        itemCol="movieId",
        ratingCol="rating",
        coldStartStrategy="drop",
        nonnegative=False,
    )
    centred = training.withColumn("rating", F.col("rating") - F.lit(mean))
    return RatingModel(als.fit(centred), mean)


def predict(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with a ``prediction`` column on the rating scale."""
    scored = model.factors.transform(pairs)
    return scored.withColumn("prediction", F.col("prediction") + F.lit(model.mean))


def score_pairs(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """The model's score for each given pair, next to the pair's rating."""
    return predict(model, pairs).select(
        F.col("userId").cast("bigint").alias("userId"),
        F.col("movieId").cast("bigint").alias("movieId"),
        "rating",
        F.col("prediction").cast("float").alias("score"),
    )


def _best(model: RatingModel, sources: DataFrame, targets: DataFrame, k: int, names: tuple[str, str]) -> DataFrame:
    own, other = names
    return best_matches(sources, targets, k).select(
        F.col("id").alias(own),
        F.col("rank").cast("int").alias("rank"),
        F.col("other").alias(other),
        (F.col("score") + F.lit(model.mean)).cast("float").alias("score"),
    )


def best_movies_per_user(model: RatingModel, k: int) -> DataFrame:
    """The ``k`` best-scored movies of every user, ranked 1 to ``k``."""
    return _best(model, model.factors.userFactors, model.factors.itemFactors, k, ("userId", "movieId"))


def best_users_per_movie(model: RatingModel, k: int) -> DataFrame:
    """The ``k`` best-scored users of every movie, ranked 1 to ``k``."""
    return _best(model, model.factors.itemFactors, model.factors.userFactors, k, ("movieId", "userId"))


def holdout_rmse(training: DataFrame, test: DataFrame, **als_params) -> DataFrame:
    """Error of the model on held-out pairs against predicting the training mean.

    Test pairs whose user or movie has no training pair are dropped first."""
    known = test.join(training.select("userId").distinct(), "userId", "left_semi").join(
        training.select("movieId").distinct(), "movieId", "left_semi"
    )
    model = fit(training, **als_params)
    scored = predict(model, known)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(model.mean), 2))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    )


def top_scored(scores: DataFrame, k: int, movies: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The ``k`` best-scored movies per user (ties by movie id), with titles.

    ``wanted``, a table of ``userId``, ``movieId`` or both, limits the scores that are
    ranked to those users and movies.

    ``row_number() <= k`` lets Spark keep only the best ``k`` rows per user in every
    task before the shuffle, so an active user's rows never gather in one place."""
    if wanted is not None:
        scores = scores.join(wanted, wanted.columns, "left_semi")
    w = Window.partitionBy("userId").orderBy(F.col("score").desc(), F.col("movieId").asc())
    best = scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    titled = best.join(checked_broadcast(movies.select("movieId", "title")), "movieId", "left")
    return titled.select(
        F.col("userId").cast("bigint").alias("userId"),
        F.col("rank").cast("int").alias("rank"),
        F.col("movieId").cast("bigint").alias("movieId"),
        F.col("score").cast("double").alias("score"),
        "title",
    )
