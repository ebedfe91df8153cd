"""Movies with a similar audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checked_broadcast

BLOCK = 512


def shared_audience(likes: DataFrame, min_shared: int = 3, block: int = BLOCK) -> DataFrame:
    """Pairs of movies ``low`` < ``high`` liked by at least ``min_shared`` users, with their
    number ``shared``. ``likes`` holds each ``userId, movieId`` once.

    A user's pairs grow with the square of their likes. A pair that enough users share is
    also shared by someone outside the ``min_shared - 1`` most active ones, so those few users
    propose no pairs; they are only counted in the pairs that others propose. The movies of
    everyone else are cut into blocks, and each two blocks make a row of their own, so a very
    active user is spread over many tasks.
    """
    sizes = likes.groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    busiest = [r["userId"] for r in sizes.orderBy(F.desc("n"), "userId").limit(min_shared - 1).collect()]
    is_busy = F.col("userId").isin(busiest) if busiest else F.lit(False)

    part = F.pmod(F.xxhash64("movieId"), F.ceil(F.col("n") / block)).alias("part")
    blocks = likes.filter(~is_busy).join(sizes, "userId").select("userId", part, "movieId")
    blocks = blocks.groupBy("userId", "part").agg(F.collect_list("movieId").alias("movies"))
    other = blocks.select("userId", F.col("part").alias("other_part"), F.col("movies").alias("others"))
    rows = blocks.join(other, "userId").filter(F.col("part") <= F.col("other_part"))
    one = rows.select(F.explode("movies").alias("a"), "others", (F.col("part") == F.col("other_part")).alias("same"))
    two = one.select("a", F.explode("others").alias("b"), "same").filter(~F.col("same") | (F.col("a") < F.col("b")))
    pairs = two.groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).agg(F.count(F.lit(1)).alias("shared"))

    fans = checked_broadcast(likes.filter(is_busy).groupBy("movieId").agg(F.collect_list("userId").alias("fans")))
    for side in ("low", "high"):
        pairs = pairs.join(fans.select(F.col("movieId").alias(side), F.col("fans").alias(f"{side}_fans")), side, "left")
    both = F.coalesce(F.size(F.array_intersect("low_fans", "high_fans")), F.lit(0))
    both = F.when(F.col("low_fans").isNotNull() & F.col("high_fans").isNotNull(), both).otherwise(0)
    return pairs.select("low", "high", (F.col("shared") + both).alias("shared")).filter(F.col("shared") >= min_shared)


def related_movies(pairs: DataFrame, min_shared: int = 3, k: int = 10, liked: float = 4.0, block: int = BLOCK) -> DataFrame:
    """For every movie, the ``k`` others whose audiences are most alike: users who like both,
    divided by users who like either. Ties go to more shared users, then to the lower id.

    ``pairs`` holds one averaged ``rating`` per ``userId`` and ``movieId``; a user likes a
    movie rated at least ``liked`` on average."""
    likes = pairs.filter(F.col("rating") >= liked).select(*(F.col(c).cast("bigint").alias(c) for c in ("userId", "movieId")))
    audience = checked_broadcast(likes.groupBy("movieId").agg(F.count(F.lit(1)).alias("n")))
    shared = shared_audience(likes, min_shared, block)
    for side in ("low", "high"):
        shared = shared.join(audience.select(F.col("movieId").alias(side), F.col("n").alias(f"{side}_n")), side)
    scored = shared.withColumn("similarity", F.col("shared") / (F.col("low_n") + F.col("high_n") - F.col("shared")))
    ends = [F.struct(F.col(a).alias("movieId"), F.col(b).alias("relatedId")) for a, b in (("low", "high"), ("high", "low"))]
    both_ways = scored.select(F.explode(F.array(*ends)).alias("e"), "shared", "similarity").select("e.*", "shared", "similarity")
    order = Window.partitionBy("movieId").orderBy(F.desc("similarity"), F.desc("shared"), "relatedId")
    ranked = both_ways.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("movieId", F.col("rank").cast("int").alias("rank"), "relatedId", "shared", "similarity")
