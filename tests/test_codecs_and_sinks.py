"""Codecs and sinks: JSON binding, 8-byte keys, and write-then-read round trips."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marquee.functions.codecs import bind_json, key_to_long, long_to_key
from marquee.operators.summaries import ENRICHED_FIELDS, import_summaries
from marquee.sources import files, topics
from marquee.sources.catalog import load_catalog
from marquee.operators.movies import scan_movie_csv
from tests.conftest import assert_same_rows


def test_long_keys_round_trip(spark):
    df = spark.createDataFrame([(1,), (328,), (-1,), (2**62,), (None,)], "x BIGINT")
    rows = df.select("x", long_to_key(F.col("x")).alias("k")).select("x", "k", key_to_long(F.col("k")).alias("y")).collect()
    for r in rows:
        assert r["x"] == r["y"]
        if r["x"] is not None:
            assert len(r["k"]) == 8
    assert bytes(rows[1]["k"]) == b"\x00\x00\x00\x00\x00\x00\x01\x48"


def test_json_binding_is_all_or_nothing(spark):
    # Made-up records covering each way a value can fail to bind.
    values = [
        '{"movieId":1,"title":"A ","year":"","genres":"-","userId":7,"rating":4.5,"timestamp":10}',
        '{"movieId":1,"rating":"4.5"}',
        '{"movieId":1,"title":5,"rating":4.5}',
        '{"movieId":1,"rating":4.5,"extra":[1,2]}',
        '{"movieId":1,"rating":4',
        "[1,2]",
        "not json",
        None,
        '{"movieId":null,"rating":3}',
        '{"movieId":1.5,"rating":3}',
        '{"movieId":1,"rating":3} trailing',
        ' {"movieId":2,"rating":3}\n',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, value STRING")
    record, ok = bind_json(F.col("value"), ENRICHED_FIELDS)
    got = {r["i"]: (r["ok"], r["r"]) for r in df.select("i", ok.alias("ok"), record.alias("r")).collect()}
    assert [i for i in got if got[i][0]] == [0, 3, 8, 11]
    assert got[0][1]["title"] == "A " and got[0][1]["rating"] == 4.5
    assert got[3][1]["movieId"] == 1 and got[3][1]["title"] is None
    assert got[8][1]["movieId"] is None and got[8][1]["rating"] == 3.0


def test_summary_tombstones_are_kept(spark):
    feed = spark.createDataFrame(
        [(0, b"\x00" * 7 + b"\x01", '{"movieId":1,"ratingCount":2,"ratingTotal":5.5}'), (1, b"\x00" * 7 + b"\x01", None), (2, b"\x00" * 7 + b"\x01", '{"movieId":1')],
        "offset BIGINT, key BINARY, value STRING",
    )
    parsed = import_summaries(feed)
    rows = {r["offset"]: (r["key_id"], r["tombstone"], r["ratingCount"]) for r in parsed.rows.collect()}
    assert rows == {0: (1, False, 2), 1: (1, True, None)}
    assert [r["offset"] for r in parsed.rejects.collect()] == [2]


ENRICHED_ROWS = [
    (1, 7, "Plain", "1995", 4.5, 100, "Drama"),
    (2, 8, "Has ## inside", "", 3.0, 110, "Comedy|Drama"),
    (3, 9, '  Quotes "and" blanks  ', "2001", 0.5, 120, "-"),
    (4, 10, "Ünïcödé 映画 🎬", "1999", 5.0, 130, "Sci-Fi"),
    (6, 12, "Apartment #", "1995", 2.0, 140, "#"),
    (7, 13, "# first", "#1", 2.0, 150, 'a"#'),
]
ENRICHED_DDL = "movieId BIGINT, userId BIGINT, title STRING, year STRING, rating FLOAT, timestamp BIGINT, genres STRING"


def test_delimited_round_trip(spark, scratch_dir):
    rows = spark.createDataFrame(ENRICHED_ROWS, ENRICHED_DDL)
    path = os.path.join(scratch_dir, "delimited")
    files.export_delimited(rows, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "1##7##Plain##1995##    4.50##100##Drama" in text
    back = files.import_delimited(spark, path)
    assert_same_rows(back.collect(), rows.select(*back.columns).collect())


def test_json_lines_round_trip(spark, scratch_dir):
    rows = spark.createDataFrame(ENRICHED_ROWS + [(5, 11, None, None, 1.0, None, None)], ENRICHED_DDL)
    fields = [n for n, _ in ENRICHED_FIELDS]
    path = os.path.join(scratch_dir, "json")
    files.export_json_lines(rows, fields, path)
    assert '"title":null' in "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".txt"))
    back = files.import_enriched_json_lines(spark, path)
    assert_same_rows(back.collect(), rows.select(*fields).collect())


def test_backfill_keeps_file_order(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(i, f"f{i % 2}.csv", f"line {i}\r" if i % 3 == 0 else f"line {i}") for i in range(40)],
        "offset BIGINT, source_file STRING, value STRING",
    )
    path = os.path.join(scratch_dir, "topic")
    files.backfill(lines, path, partitions=4)
    back = files.read_backfill(spark, path)
    assert back.filter("key IS NOT NULL").count() == 0
    assert not any(r["value"].endswith("\r") for r in back.collect())
    # Reading the part files in name order gives each file's lines in offset order.
    ordered = back.withColumn("_f", F.input_file_name()).orderBy("_f").collect()
    for name in ("f0.csv", "f1.csv"):
        seqs = [r["seq"] for r in ordered if r["source_file"] == name]
        assert seqs == sorted(seqs)


def test_catalog_load_twice_gives_same_table(spark, scratch_dir):
    raw = os.path.join(scratch_dir, "raw")
    lines = ["movieId,title,genres", '5,"A, B (1999)",Drama|Comedy', "6,Sub,(no genres listed)", "7,Empty,", "", "movieId,title,genres"]
    spark.createDataFrame([(v,) for v in lines], "value STRING").coalesce(1).write.text(raw)
    first, n1 = load_catalog(spark, "cat_test", raw, os.path.join(scratch_dir, "movie"))
    rows1 = first.collect()
    second, n2 = load_catalog(spark, "cat_test", raw, os.path.join(scratch_dir, "movie"))
    assert n1 == n2 == 3 == len(rows1)
    assert_same_rows(second.collect(), rows1)
    got = {r["movieId"]: (r["title"], list(r["genre"])) for r in rows1}
    assert got == {5: ("A, B (1999)", ["Drama", "Comedy"]), 6: ("Sub", ["(no genres listed)"]), 7: ("Empty", [""])}
    scanned = scan_movie_csv(spark.createDataFrame([(0, v) for v in lines], "offset BIGINT, value STRING"))
    assert scanned.filter("title <> 'title'").count() == n1
    elsewhere = spark.newSession().table("cat_test.movie_raw")
    assert_same_rows(elsewhere.collect(), scanned.select("movieId", "title", "genre").collect())


def test_topic_batches_are_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "topic")
    records = spark.createDataFrame([(b"k", "v1", 1)], "key BINARY, value STRING, seq BIGINT")
    topics.write_batch(records, path, 0)
    topics.write_batch(records, path, 0)
    assert topics.read_topic(spark, path).count() == 1


def test_summary_topic_round_trip(spark, scratch_dir):
    from marquee.schemas import SUMMARY

    summaries = spark.createDataFrame(
        [(1, "", "Alpha ", 3, 7.0), (20, None, ", Beta, The ", 1, 5.0), (2**40, "1999", "Ünï 映画", 2, 7.5)],
        "movieId BIGINT, year STRING, title STRING, ratingCount BIGINT, ratingTotal DOUBLE",
    )
    path = os.path.join(scratch_dir, "topic")
    files.publish_summaries(summaries, path)
    back = topics.read_topic(spark, path)
    decoded = back.select(key_to_long(F.col("key")).alias("k"), F.from_json("value", SUMMARY).alias("s"))
    assert decoded.filter("k <> s.movieId").count() == 0
    assert '"year":null' in "".join(r["value"] for r in back.collect())
    assert_same_rows(decoded.select("s.*").collect(), summaries.collect())
