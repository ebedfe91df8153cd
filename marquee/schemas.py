"""Record schemas shared by the jobs, as DDL strings and StructTypes.

Every feed is read with an explicit schema; nothing is inferred.
"""

from pyspark.sql import types as T

# Raw feeds as they arrive: one record per line or message.
MOVIE_FEED = "offset BIGINT, ingest_ts TIMESTAMP_NTZ, source_file STRING, value STRING"
RATING_FEED = "offset BIGINT, topic_partition INT, ingest_ts TIMESTAMP_NTZ, value STRING"
KEYED_FEED = "offset BIGINT, topic_partition INT, ingest_ts TIMESTAMP_NTZ, key BINARY, value STRING"
TEXT_FEED = "offset BIGINT, ingest_ts TIMESTAMP_NTZ, value STRING"
RATING_STORE = "row_key STRING, uid STRING, mid STRING, rt FLOAT, batch_id BIGINT, write_seq BIGINT"

FEEDS = {
    "movie_feed": MOVIE_FEED,
    "rating_feed": RATING_FEED,
    "enriched_feed": KEYED_FEED,
    "summary_feed": KEYED_FEED,
    "text_feed": TEXT_FEED,
    "rating_store": RATING_STORE,
}

# Typed records.
MOVIE_COLUMNS = ["movieId", "title", "year", "genres"]
RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
ENRICHED_COLUMNS = ["movieId", "title", "year", "genres", "userId", "rating", "timestamp"]
SUMMARY_COLUMNS = ["movieId", "year", "title", "ratingCount", "ratingTotal"]

ENRICHED = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("userId", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("year", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("ratingCount", T.LongType()),
        T.StructField("ratingTotal", T.DoubleType()),
    ]
)

# Topic transport: a directory of Parquet files holding keyed records. The same
# columns come out of Spark's Kafka source after a cast of value to string.
TOPIC = "key BINARY, value STRING, batch_id BIGINT, seq BIGINT"
