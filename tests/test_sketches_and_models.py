"""Approximate statistics meet their error bounds and the ALS jobs meet their laws,
on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marquee.operators import recommend, sketches, words
from marquee.plans import batch, models
from marquee.sources.feeds import read_feed


def test_distinct_raters_within_bound(spark, sf001):
    ratings = batch.strict_ratings(spark, sf001)
    exact = {r["movieId"]: r["n"] for r in ratings.groupBy("movieId").agg(F.countDistinct("userId").alias("n")).collect()}
    for r in sketches.distinct_raters(ratings).collect():
        true = exact[r["movieId"]]
        assert abs(r["raters"] - true) <= max(0.05 * true, 1)
        assert 1 <= r["raters"] <= r["ratingCount"]


def test_median_rank_within_bound(spark, sf001):
    ratings = batch.strict_ratings(spark, sf001)
    per_movie = {}
    for r in ratings.select("movieId", "rating").collect():
        per_movie.setdefault(r["movieId"], []).append(r["rating"])
    for r in sketches.median_rating(ratings).collect():
        values = sorted(per_movie[r["movieId"]])
        n = len(values)
        middle = (n + 1) / 2
        tolerance = max(0.01 * n, 1)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median"]]
        assert ranks and min(abs(k - middle) for k in ranks) <= tolerance


def test_heavy_hitters_bounds(spark, sf001):
    lines = read_feed(spark, sf001, "text_feed", ["value"])
    counts = {r["word"]: r["count"] for r in words.count_words(lines).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["count_estimate"] for r in words.heavy_hitters(lines).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0009 * total and counts[w] <= e <= counts[w] + 0.0001 * total for w, e in got.items())


def test_als_scores_beat_the_mean(spark, sf001):
    scores = models.als_scores(spark, sf001)
    stats = scores.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("score"), 2))).alias("rmse"),
        F.avg("rating").alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    baseline = scores.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(stats["mean"]), 2)))).first()[0]
    assert stats["n"] == models.training_pairs(spark, sf001).count()
    assert math.isfinite(stats["rmse"]) and stats["rmse"] < baseline


def test_recommendations_are_ranked(spark, sf001):
    training = models.training_pairs(spark, sf001)
    model = recommend.fit(training)
    best = recommend.best_movies_per_user(model, 10).collect()
    per_user = {}
    for r in best:
        per_user.setdefault(r["userId"], []).append((r["rank"], r["movieId"], r["score"]))
    n_movies = training.select("movieId").distinct().count()
    for recs in per_user.values():
        recs.sort()
        assert [k for k, _, _ in recs] == list(range(1, len(recs) + 1))
        assert len(recs) == min(10, n_movies)
        assert len({m for _, m, _ in recs}) == len(recs)
        scores = [s for _, _, s in recs]
        assert all(math.isfinite(s) for s in scores) and scores == sorted(scores, reverse=True)


def test_training_rejects_bad_cells(spark):
    cells = spark.createDataFrame(
        [("1", "10", 4.0), ("1", "10", 5.0), ('"1"', "10", 3.0), ("1", "a", 3.0), ("2", "10", float("nan")), ("3000000000", "1", 2.0), (" 2", "10", 1.0)],
        "uid STRING, mid STRING, rt FLOAT",
    )
    parsed = recommend.training_ratings(cells)
    assert [(r["userId"], r["movieId"], r["rating"]) for r in parsed.rows.collect()] == [(1, 10, 4.5)]
    assert parsed.rejects.count() == 5


def test_movie_audiences_are_ranked(spark, sf001):
    training = models.training_pairs(spark, sf001)
    model = recommend.fit(training)
    best = recommend.best_users_per_movie(model, 10).collect()
    per_movie = {}
    for r in best:
        per_movie.setdefault(r["movieId"], []).append((r["rank"], r["userId"], r["score"]))
    n_users = training.select("userId").distinct().count()
    assert len(per_movie) == training.select("movieId").distinct().count()
    for recs in per_movie.values():
        recs.sort()
        assert len(recs) == min(10, n_users)
        assert len({u for _, u, _ in recs}) == len(recs)
        scores = [s for _, _, s in recs]
        assert all(math.isfinite(s) for s in scores) and scores == sorted(scores, reverse=True)


def test_lookup_of_given_users_or_movies(spark):
    scores = spark.createDataFrame([(1, 10, 4.0), (1, 11, 5.0), (2, 10, 3.0), (3, 12, 1.0)], "userId INT, movieId INT, score DOUBLE")
    movies = spark.createDataFrame([(10, "Ten"), (11, "Eleven")], "movieId BIGINT, title STRING")
    users = spark.createDataFrame([(1,), (3,), (3,), (9,), (None,)], "userId BIGINT")

    def ranked(wanted):
        found = recommend.top_scored(scores, 2, movies, wanted).collect()
        return sorted((r["userId"], r["rank"], r["movieId"]) for r in found)

    assert ranked(users) == [(1, 1, 11), (1, 2, 10), (3, 1, 12)]
    assert ranked(movies.select("movieId").filter("movieId = 10")) == [(1, 1, 10), (2, 1, 10)]
