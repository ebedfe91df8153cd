"""Catalog and rating line parsers on small hand-made lines, odd ones included."""

from __future__ import annotations

from marquee.operators.movies import parse_movie_lines_clean, parse_movie_lines_compat, scan_movie_csv
from marquee.operators.ratings import parse_ratings_lenient, parse_ratings_strict
from marquee.operators.store import keyed_ratings
from marquee.operators.words import count_words

MOVIE_LINES = [
    '70,"Salt, Sand and Wire (1964)",Western',
    "71,Kettle Song,Musical|War",
    "72,Night Tram (1978),(no genres listed)",
    "73,Glass Orchard (2013),Mystery",
    "1,Harbor (Le Port) (1995),Drama",
    "2,(12) Winters (2009),Drama",
    "3,Meet @ Noon (2001),Comedy",
    '5,"The ""Big"" Day (1999)",Drama',
    "6,Index (2010),Unlisted",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "offset BIGINT, value STRING")


def by_offset(df):
    return {r["offset"]: tuple(r[c] for c in ("title", "year", "genres")) for r in df.collect()}


def test_compat_parser_keeps_original_quirks(spark):
    got = by_offset(parse_movie_lines_compat(lines_df(spark, MOVIE_LINES)).rows)
    assert got[0] == (", Salt,  Sand and Wire ", "1964", "Western")
    assert got[1] == ("Kettle Song", "", "Musical|War")
    assert got[2] == ("Night Tram ", "1978", "-")
    assert got[3] == ("Glass Orchard ", "2013", "Mystery")
    assert got[4] == ("Harbor ", "Le Port ", "Drama")
    assert got[5] == ("", "12 Winters ", "Drama")
    assert got[6] == ("Meet ", " Noon ", "Comedy")
    assert got[7] == ("The Big Day ", "1999", "Drama")
    assert got[8] == ("Index ", "2010", "-")


def test_clean_parser_reads_standard_csv(spark):
    got = by_offset(parse_movie_lines_clean(lines_df(spark, MOVIE_LINES)).rows)
    assert got[0] == ("Salt, Sand and Wire", "1964", "Western")
    assert got[1] == ("Kettle Song", "", "Musical|War")
    assert got[2] == ("Night Tram", "1978", "-")
    assert got[3] == ("Glass Orchard", "2013", "Mystery")
    assert got[4] == ("Harbor (Le Port)", "1995", "Drama")
    assert got[5] == ("(12) Winters", "2009", "Drama")
    assert got[6] == ("Meet @ Noon", "2001", "Comedy")
    assert got[7] == ('The "Big" Day', "1999", "Drama")
    assert got[8] == ("Index", "2010", "-")


def test_odd_catalog_lines_go_to_rejects(spark):
    odd = [
        "movieId,title,genres",  # header, skipped
        "4,No Genre (2000),",  # two fields after trailing empties are dropped
        "7,(),Drama",
        "x7,Bad Id (2000),Drama",
        " 8,Leading Blank (2000),Drama",
        "",
        ",,,",
        '9,"Broken ""quote,Drama',
        "10,Trailing CR (2001),Drama\r",
        "11,Too,Many,Fields (2001),Drama",
    ]
    compat = parse_movie_lines_compat(lines_df(spark, odd))
    rows = by_offset(compat.rows)
    assert set(rows) == {2, 7, 8, 9}
    assert rows[2] == ("", "", "Drama")
    assert rows[7] == ("Broken quote", "", "Drama")
    assert rows[8] == ("Trailing CR ", "2001", "Drama")
    assert rows[9] == (", Too, Many, Fields ", "2001", "Drama")
    assert {r["offset"] for r in compat.rejects.collect()} == {1, 3, 4, 5, 6}

    clean = parse_movie_lines_clean(lines_df(spark, odd))
    assert set(by_offset(clean.rows)) == {1, 2, 8}
    assert by_offset(clean.rows)[1] == ("No Genre", "2000", "")
    assert {r["offset"] for r in clean.rejects.collect()} == {3, 4, 5, 6, 7, 9}


def test_raw_csv_scan_handles_both_quote_escapes(spark):
    lines = [
        "movieId,title,genres",
        '5,"The ""Big"" Day (1999)",Drama',
        '6,"The \\"Big\\" Day (1999)",Drama',
        '7,"A, B (1989)",Comedy',
        "8,No Genre",
        "9",
        "",
        "10,,Drama\r",
        "x,Bad Id,Drama",
    ]
    got = {r["offset"]: (r["movieId"], r["title"], r["genre"]) for r in scan_movie_csv(lines_df(spark, lines)).collect()}
    assert got[0] == (None, "title", "genres")
    assert got[1] == (5, 'The "Big" Day (1999)', "Drama")
    assert got[2] == (6, 'The "Big" Day (1999)', "Drama")
    assert got[3] == (7, "A, B (1989)", "Comedy")
    assert got[4] == (8, "No Genre", None)
    assert got[5] == (9, "", None)
    assert 6 not in got
    assert got[7] == (10, "", "Drama")
    assert got[8] == (None, "Bad Id", "Drama")


RATING_LINES = [
    "1,10,4.5,100",
    "userId,movieId,rating,timestamp",
    '"1","10","4.5","100"',
    "1,10,4.5,100,extra",
    "1,10,4.5",
    "a,b,3,100",
    "1,10,bad,100",
    "1,10,NaN,100",
    "",
    ",,,",
    "1,10,4,5,100",
    "1,10, 4.5e0 ,100",
    "1,10,4.5,100\r",
    "1,10,Infinity,100",
    None,
]


def test_strict_rating_parser(spark):
    parsed = parse_ratings_strict(lines_df(spark, RATING_LINES))
    rows = {r["offset"]: (r["userId"], r["movieId"], r["rating"], r["timestamp"]) for r in parsed.rows.collect()}
    assert rows == {
        0: (1, 10, 4.5, 100),
        2: (1, 10, 4.5, 100),
        3: (1, 10, 4.5, 100),
        10: (1, 10, 4.0, 5),
        11: (1, 10, 4.5, 100),
    }
    assert {r["offset"] for r in parsed.rejects.collect()} == {4, 5, 6, 7, 8, 9, 12, 13}


def test_lenient_rating_parser(spark):
    rows = {r["offset"]: (r["uid"], r["mid"], r["rt"]) for r in parse_ratings_lenient(lines_df(spark, RATING_LINES)).collect()}
    assert rows == {
        0: ("1", "10", 4.5),
        3: ("1", "10", 4.5),
        4: ("1", "10", 4.5),
        5: ("a", "b", 3.0),
        10: ("1", "10", 4.0),
        11: ("1", "10", 4.5),
        12: ("1", "10", 4.5),
    }


def test_row_keys_with_and_without_movie(spark):
    df = spark.createDataFrame(
        [(1, "2017-07-14 02:40:00", "7", "10", 4.0), (2, "2017-07-14 02:40:00", "7", "20", 3.0)],
        "offset BIGINT, ts STRING, uid STRING, mid STRING, rt FLOAT",
    ).selectExpr("offset", "CAST(ts AS TIMESTAMP_NTZ) AS ingest_ts", "uid", "mid", "rt")
    clean = sorted(r["row_key"] for r in keyed_ratings(df, True).collect())
    compat = sorted(r["row_key"] for r in keyed_ratings(df, False).collect())
    assert clean == ["-1500000000000-7-10", "-1500000000000-7-20"]
    assert compat == ["-1500000000000-7", "-1500000000000-7"]


def test_word_tokens(spark):
    lines = spark.createDataFrame(
        [("Hello, hello world!",), (" lead",), ("",), ("!!!",), ("don't a_b",), ("Café über",), (None,)], "value STRING"
    )
    clean = {r["word"]: r["count"] for r in count_words(lines).collect()}
    assert clean == {"hello": 2, "world": 1, "lead": 1, "don": 1, "t": 1, "a_b": 1, "caf": 1, "ber": 1}
    compat = {r["word"]: r["count"] for r in count_words(lines, compat=True).collect()}
    assert compat == {**clean, "": 2}
