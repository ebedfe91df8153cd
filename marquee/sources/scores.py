"""Score tables laid out for requests, and the answers to a batch of them.

The pairs are kept twice, by user and by movie, in folders by hash of that id. A batch of
requests reads only the folders of the ids it names. Within a folder the files follow the
id, and the pairs of a very popular movie are spread over several files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.codecs import is_finite
from marquee.session import checked_broadcast

PARTS = 64
SIDES = {"user": ("userId", "movieId"), "movie": ("movieId", "userId")}
COLUMNS = "userId BIGINT, movieId BIGINT, score DOUBLE, part INT"


def _part(name: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col(name).cast("bigint")), F.lit(parts)).cast("int").alias("part")


def write_scores(scores: DataFrame, path: str, parts: int = PARTS) -> None:
    """Write a table of one ``score`` per ``userId`` and ``movieId`` under the new folder
    ``path``. Pairs without a finite score are left out. ``scores`` is read several times."""
    ids = [F.col(name).cast("bigint").alias(name) for name in ("userId", "movieId")]
    pairs = scores.filter(is_finite(F.col("score"))).select(*ids, F.col("score").cast("double").alias("score"))
    for kind, (own, other) in SIDES.items():
        laid = pairs.select("*", _part(own, parts)).repartitionByRange("part", own, other)
        laid.sortWithinPartitions("part", own, other).write.partitionBy("part").parquet(os.path.join(path, kind))


def _best(ids: DataFrame, path: str, kind: str, k: int, parts: int) -> DataFrame:
    own, other = SIDES[kind]
    named = [row["part"] for row in ids.select(_part("id", parts)).distinct().collect()]  # at most ``parts`` numbers
    scores = ids.sparkSession.read.schema(COLUMNS).parquet(os.path.join(path, kind)).filter(F.col("part").isin(named))
    # Ranked before the join, each task passes on at most k pairs of an id, however popular.
    ranks = F.row_number().over(Window.partitionBy(own).orderBy(F.col("score").desc(), other))
    best = scores.drop("part").withColumn("rank", ranks).filter(F.col("rank") <= k)
    return best.withColumn("id", F.col(own)).join(ids, "id").withColumn("kind", F.lit(kind))


def answer_requests(requests: DataFrame, path: str, k: int, movies: DataFrame, parts: int = PARTS) -> DataFrame:
    """The ``k`` best pairs for every requested id, from the score table under ``path``.

    ``requests`` holds ``kind``, either ``user`` or ``movie``, and ``id``. Asking twice
    changes nothing; null ids, other kinds and ids without a score give no row. Ties go to
    the lower id of the other side. ``movies`` gives the titles, null for unknown movies, and
    ``parts`` is what the table was written with.
    """
    asked = requests.filter("id is not null").select("kind", F.col("id").cast("bigint").alias("id")).distinct()
    by_user, by_movie = (_best(asked.filter(F.col("kind") == kind).select("id"), path, kind, k, parts) for kind in SIDES)
    titles = checked_broadcast(movies.select("movieId", "title"))
    return by_user.unionByName(by_movie).join(titles, "movieId", "left").select(
        "kind", "id", F.col("rank").cast("int").alias("rank"), "userId", "movieId", "score", "title"
    )
