"""Declared schemas for every input, so nothing is inferred at read time.

Inference costs an extra pass over the input and is fragile: a field that is
null throughout a file would be inferred as a string and nested access on it
would then fail.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLACE_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

POINT_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

USER_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ]
)

# A post as stored in the posts table: one row per line of a daily dump.
POST_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_screen_name", T.StringType()),
        T.StructField("place", PLACE_TYPE),
        T.StructField("geo", POINT_TYPE),
        T.StructField("coordinates", POINT_TYPE),
        T.StructField("source_file", T.StringType()),
    ]
)

# A post object as delivered by the platform, in dumps and on the live stream.
RAW_POST_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", USER_TYPE),
        T.StructField("lang", T.StringType()),
        T.StructField("place", PLACE_TYPE),
        T.StructField("geo", POINT_TYPE),
        T.StructField("coordinates", POINT_TYPE),
        T.StructField("timestamp_ms", T.StringType()),
    ]
)

# Any message of the live stream: a post, a deletion notice or a rate-limit
# notice.  The corrupt-record column receives payloads that do not parse.
CORRUPT_COLUMN = "_corrupt_payload"
STREAM_PAYLOAD_SCHEMA = T.StructType(
    list(RAW_POST_SCHEMA.fields)
    + [
        T.StructField(
            "delete",
            T.StructType(
                [
                    T.StructField(
                        "status",
                        T.StructType(
                            [
                                T.StructField("id", T.LongType()),
                                T.StructField("id_str", T.StringType()),
                                T.StructField("user_id", T.LongType()),
                            ]
                        ),
                    ),
                    T.StructField("timestamp_ms", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "limit",
            T.StructType(
                [
                    T.StructField("track", T.LongType()),
                    T.StructField("timestamp_ms", T.StringType()),
                ]
            ),
        ),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

STREAM_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

STOP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

WATCH_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

TWEET_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

TWEET_LINKS_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("source_user_id", T.LongType()),
    ]
)
