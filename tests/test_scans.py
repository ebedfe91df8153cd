"""Chunked ordered scans equal a plain per-key scan, whatever the chunk size, and the
worked join and summary scenario gives its known results."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators.enrich import enrich_as_of, enrich_ratings
from marquee.operators.movies import current_catalog, next_value_by_key
from marquee.operators.scan import running_by_key
from marquee.operators.summaries import fold_ratings, summarize_by_key, summary_history


def random_rows(n=400, keys=4, seed=7):
    rnd = random.Random(seed)
    rows = []
    for offset in range(n):
        # Key 1 is hot: about half of all rows.
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, keys)
        title = None if rnd.random() < 0.3 else f"t{offset}"
        rows.append((offset, key, float(rnd.randint(1, 10)) / 2, title))
    return rows


def test_running_by_key_equals_plain_scan(spark):
    rows = random_rows()
    df = spark.createDataFrame(rows, "offset BIGINT, k BIGINT, v DOUBLE, title STRING")
    for chunk in (7, 50, 1000):
        got = running_by_key(
            df,
            "k",
            "offset",
            F.floor(F.col("offset") / chunk),
            count_as="n",
            sums={"total": F.col("v")},
            last_non_null={"last_title": F.col("title")},
        ).toPandas().sort_values("offset")
        pdf = pd.DataFrame(rows, columns=["offset", "k", "v", "title"]).sort_values("offset")
        pdf["n"] = pdf.groupby("k").cumcount() + 1
        pdf["total"] = pdf.groupby("k")["v"].cumsum()
        pdf["last_title"] = pdf.groupby("k")["title"].ffill()
        assert list(got["n"]) == list(pdf["n"])
        assert list(got["total"]) == list(pdf["total"])
        assert [x if isinstance(x, str) else None for x in got["last_title"]] == [
            x if isinstance(x, str) else None for x in pdf["last_title"]
        ]


def test_next_value_by_key_equals_lead(spark):
    rows = random_rows(200)
    df = spark.createDataFrame(rows, "offset BIGINT, k BIGINT, v DOUBLE, title STRING")
    got = next_value_by_key(df, "k", "offset", "v", "next_v", 9).toPandas().sort_values("offset")
    pdf = pd.DataFrame(rows, columns=["offset", "k", "v", "title"]).sort_values("offset")
    pdf["next_v"] = pdf.groupby("k")["v"].shift(-1)
    assert [None if pd.isna(x) else x for x in got["next_v"]] == [None if pd.isna(x) else x for x in pdf["next_v"]]


# The worked scenario: movie and rating lines interleaved in one log (seq = offset).
SCENARIO_MOVIES = [(1, 10, "Alpha", "1995", "Drama|Comedy"), (5, 20, "Beta", "", "-"), (7, 10, "Alpha Redux", "1995", "Drama")]
SCENARIO_RATINGS = [(2, 1, 10, 4.0, 100), (3, 1, 20, 3.0, 110), (4, 2, 10, 2.5, 90), (6, 2, 20, 5.0, 120), (8, 3, 10, 0.5, 130), (9, 3, 99, 1.0, 140)]


def scenario(spark):
    movies = spark.createDataFrame(SCENARIO_MOVIES, "offset BIGINT, movieId BIGINT, title STRING, year STRING, genres STRING")
    movies = movies.withColumn("ingest_ts", F.timestamp_seconds("offset").cast("timestamp_ntz"))
    ratings = spark.createDataFrame(SCENARIO_RATINGS, "offset BIGINT, userId BIGINT, movieId BIGINT, rating FLOAT, timestamp BIGINT")
    ratings = ratings.withColumn("ingest_ts", F.timestamp_seconds("offset").cast("timestamp_ntz"))
    return movies, ratings


def test_snapshot_join_and_summary(spark):
    movies, ratings = scenario(spark)
    joined = enrich_ratings(ratings, current_catalog(movies))
    assert sorted(r["offset"] for r in joined.collect()) == [2, 3, 4, 6, 8]
    summary = {r["movieId"]: (r["ratingCount"], r["ratingTotal"]) for r in summarize_by_key(joined, "movieId").collect()}
    assert summary == {10: (3, 7.0), 20: (2, 8.0)}


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 64 << 20])
def test_as_of_replay(spark, max_broadcast_bytes):
    movies, ratings = scenario(spark)
    found = enrich_as_of(ratings, movies, chunk_seconds=2, max_broadcast_bytes=max_broadcast_bytes)
    replay = {r["offset"]: r["title"] for r in found.collect()}
    assert replay == {2: "Alpha", 4: "Alpha", 6: "Beta", 8: "Alpha Redux"}
    joined = enrich_as_of(ratings, movies)
    summary = {r["movieId"]: (r["ratingCount"], r["ratingTotal"]) for r in summarize_by_key(joined, "movieId").collect()}
    assert summary == {10: (3, 7.0), 20: (1, 5.0)}


def test_history_and_fold(spark):
    movies, ratings = scenario(spark)
    joined = enrich_ratings(ratings, current_catalog(movies)).withColumn("key_id", F.col("movieId"))
    history = summary_history(joined, chunk=3).filter("movieId = 10").orderBy("offset").collect()
    assert [(r["ratingCount"], r["ratingTotal"]) for r in history] == [(1, 4.0), (2, 6.5), (3, 7.0)]
    latest = {r["movieId"]: (r["rating"], r["userId"], r["timestamp"]) for r in fold_ratings(joined).collect()}
    earliest = {r["movieId"]: r["timestamp"] for r in fold_ratings(joined, take_latest=False).collect()}
    assert latest[10] == (7.0, 0, 130)
    assert earliest[10] == 90
