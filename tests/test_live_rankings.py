"""Live rankings of growing counts, batch by batch and across restarts. All counts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from marquee.streaming import rankings as live
from tests.conftest import assert_same_rows

N = 4


def test_every_batch_ranks_all_users_from_changed_ones_only(spark, scratch_dir, monkeypatch):
    feed, out, checkpoint = (os.path.join(scratch_dir, name) for name in ("feed", "ranking", "checkpoint"))
    changes, plain = [], live.next_ranking

    def counted(changed, *rest):
        changes.append({row["userId"] for row in changed.collect()})
        return plain(changed, *rest)

    monkeypatch.setattr(live, "next_ranking", counted)
    order = [F.col("ratingCount").desc(), F.col("userId").asc()]
    pick, counts = random.Random(11), Counter()
    batches = [[pick.randint(1, 12) for _ in range(size)] for size in (2, 15, 1, 30, 30)]
    batches += [[12] * 40, [12], [None, None, 3]]  # one user overtakes all; ratings without a user
    for users in batches:  # every batch is a new run from the same checkpoint
        spark.createDataFrame([(u,) for u in users], "userId BIGINT").coalesce(1).write.mode("append").parquet(feed)
        source = spark.readStream.schema("userId BIGINT").parquet(feed)
        totals = source.groupBy("userId").agg(F.count(F.lit(1)).alias("ratingCount"))
        live.growing_ranking_stream(spark, totals, "userId", order, N, out, checkpoint)
        counts.update(users)
        best = sorted(counts.items(), key=lambda c: (-c[1], c[0] is not None, c[0]))[:N]
        expected = [(rank, user, count) for rank, (user, count) in enumerate(best, 1)]
        assert_same_rows(live.current_ranking(spark, out).collect(), expected)
        assert changes[-1] == set(users)
    assert len(changes) == len(batches)
