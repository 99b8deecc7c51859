"""Messages of the live stream: classify, quarantine and project them.

A message is ``(msg_offset, received_at, payload)``, where the payload is one
JSON document: a post object, a deletion notice
``{"delete": {"status": {"id": ...}}}`` or a rate-limit notice
``{"limit": ...}``.  Keep-alive messages are blank and some arrive cut off
mid-way.  Every function here is a plain DataFrame transformation, so it
serves a streaming DataFrame and a batch one alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import temporal
from tidewatch.sources.schemas import CORRUPT_COLUMN, STREAM_PAYLOAD_SCHEMA

BLANK = "blank"
INVALID = "invalid"
POST = "post"
DELETE = "delete"
LIMIT = "limit"
OTHER = "other"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BLANK_PAYLOAD = r"^\s*$"


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``m`` (the payload parsed under the declared schema) and ``kind``.

    ``kind`` is 'blank' (empty or white space only), 'invalid' (not one
    complete JSON object), 'delete', 'limit', 'post' (an object with an
    integer id and neither a delete nor a limit member) or 'other'.
    """
    parsed = messages.withColumn(
        "m",
        F.from_json(
            "payload",
            STREAM_PAYLOAD_SCHEMA,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN},
        ),
    )
    payload, m = F.col("payload"), F.col("m")
    # In a list with one more element, a payload that is one complete document gives two.  Any object reads as a map,
    # whatever its members' types, so that a post with an odd optional member stays a post.
    one_document = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2
    an_object = F.from_json(payload, "map<string,string>", _STRICT).isNotNull()
    kind = (
        F.when(payload.isNull() | payload.rlike(_BLANK_PAYLOAD), F.lit(BLANK))
        .when(~F.coalesce(one_document & an_object, F.lit(False)), F.lit(INVALID))
        .when(m["delete"].isNotNull(), F.lit(DELETE))
        .when(m["limit"].isNotNull(), F.lit(LIMIT))
        .when(m["id"].isNotNull(), F.lit(POST))
        .otherwise(F.lit(OTHER))
    )
    return parsed.withColumn("kind", kind)


def bad_messages(classified: DataFrame) -> DataFrame:
    """The quarantine: blank and invalid messages with the payload as delivered."""
    return classified.where(F.col("kind").isin(BLANK, INVALID)).select(
        "msg_offset", "received_at", "payload", F.col("kind").alias("reason")
    )


def post_messages(classified: DataFrame) -> DataFrame:
    """One row per post message (redeliveries included), with its parsed instant ``ts``."""
    m = F.col("m")
    posts = classified.where(F.col("kind") == F.lit(POST)).select(
        m["id"].alias("tweet_id"),
        m["created_at"].alias("created_at"),
        m["text"].alias("text"),
        m["lang"].alias("lang"),
        m["user"]["id"].alias("user_id"),
        m["user"]["screen_name"].alias("user_screen_name"),
        m["place"].alias("place"),
        m["place"]["country"].alias("country"),
        "received_at",
        "msg_offset",
    )
    written = posts.withColumn("_written_at", temporal.normalized_created_at("created_at"))
    return written.withColumn("ts", temporal.instant_from_normalized("_written_at")).drop("_written_at")
