"""The archive keeps every record once, also in a great many small files."""

from __future__ import annotations

import os

from marquee.streaming import archive


def test_many_small_files(spark, scratch_dir):
    """The texts, some of them malformed on purpose, are made up for the test."""
    texts = [f'{{"n": {i}' + ("}", '\n"é', "\\", "")[i % 4] for i in range(9000)]
    source = os.path.join(scratch_dir, "source")
    spark.createDataFrame([(t,) for t in [*texts, None]], "value STRING").write.parquet(source)
    out = os.path.join(scratch_dir, "archive")
    for checkpoint in ("first", "again"):  # the second run repeats the whole first batch
        stream = spark.readStream.schema("value STRING").parquet(source)
        archive.archive_stream(spark, stream, out, os.path.join(scratch_dir, checkpoint), max_records=2)
    assert sorted(r["value"] for r in archive.read_archive(spark, out).collect()) == sorted(texts)
    files = [os.path.join(at, f) for at, _, names in os.walk(out) if archive.COMMITTED not in at for f in names]
    assert all(f.endswith(".json") for f in files)
    assert all(sum(1 for _ in open(f, "rb")) <= 2 for f in files)


def test_empty_archive(spark, scratch_dir):
    assert archive.read_archive(spark, scratch_dir).count() == 0
