"""The raw catalog scan agrees with a plain character-by-character reading of the same
CSV dialect (comma, double quotes with backslash escapes and doubled quotes) on whole
feed tables and on made-up edge lines."""

from __future__ import annotations

import os
import re

import pytest

from marquee.operators.movies import scan_movie_csv
from marquee.sources.feeds import read_feed
from tests.conftest import data_root


def read_fields(line: str) -> list[str]:
    fields, cur, i, n = [], [], 0, len(line)
    while i < n:
        c = line[i]
        if c == ",":
            fields.append("".join(cur))
            cur = []
            i += 1
        elif c == "\\":
            if i + 1 < n:
                cur.append(line[i + 1])
                i += 2
            else:
                cur.append(c)
                i += 1
        elif c == '"':
            i += 1
            while i < n:
                if line[i] == "\\" and i + 1 < n:
                    cur.append(line[i + 1])
                    i += 2
                elif line[i] == '"' and i + 1 < n and line[i + 1] == '"':
                    cur.append('"')
                    i += 2
                elif line[i] == '"':
                    i += 1
                    break
                else:
                    cur.append(line[i])
                    i += 1
        else:
            cur.append(c)
            i += 1
    fields.append("".join(cur))
    return fields


def expected_row(value: str):
    line = value[:-1] if value.endswith("\r") else value
    if line == "":
        return None
    f = read_fields(line)
    movie_id = int(f[0]) if re.fullmatch(r"[+-]?[0-9]+", f[0]) and -(2**63) <= int(f[0]) < 2**63 else None
    return (movie_id, f[1] if len(f) > 1 else "", f[2] if len(f) > 2 else None)


def compare(spark, feed):
    got = {r["offset"]: (r["movieId"], r["title"], r["genre"]) for r in scan_movie_csv(feed).collect()}
    expected = {}
    for r in feed.collect():
        row = expected_row(r["value"])
        if row is not None:
            expected[r["offset"]] = row
    diffs = [(o, got.get(o), expected.get(o)) for o in set(got) | set(expected) if got.get(o) != expected.get(o)]
    assert not diffs, diffs[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_plain_reading_of_feed(spark, folder):
    feed = read_feed(spark, os.path.join(data_root(), folder), "movie_feed", ["offset", "value"])
    compare(spark, feed)


def test_scan_matches_plain_reading_of_edge_lines(spark):
    # Made-up lines exercising quoting and escapes.
    lines = [
        'a,"b ""c"" d",e',
        'a,"b \\"c\\" d",e',
        'a,"x,y",z',
        'a,b"c,d',
        'a,"b"c,d',
        'a,"unterminated, still title',
        "a,back\\,slash,c",
        '1,"",',
        "1,,",
        "1",
        ",,",
        '"2",t,g',
        "+3,t,g,extra,fields",
        "99999999999999999999,t,g",
        "x\r",
        "\r",
        "",
        "1,tit\\le\\",
    ]
    feed = spark.createDataFrame(list(enumerate(lines)), "offset BIGINT, value STRING")
    compare(spark, feed)
