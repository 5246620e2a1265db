"""Fixed schemas of the gallery datasets.

Raw data is read with these schemas, never inferred, so a field whose type
does not fit reads as NULL instead of failing a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artwork_id", T.StringType()),
        T.StructField("submitted_at", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("technique", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("artist_age", T.LongType()),
        T.StructField("moderation_score", T.DoubleType()),
        T.StructField("is_published", T.BooleanType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("mentor_type", T.StringType()),
        T.StructField("registered_at", T.StringType()),
        T.StructField("ingestion_date", T.DateType()),
    ]
)

# Fields of one visitor activity message, in the order producers send them.
EVENT_FIELDS = [
    "event_id",
    "event_ts",
    "event_type",
    "visitor_id",
    "artist_id",
    "artwork_id",
    "exhibition_id",
    "room_id",
    "session_id",
    "source_system",
]

EVENT_PAYLOAD = T.StructType(
    [T.StructField(f, T.LongType() if f == "event_ts" else T.StringType()) for f in EVENT_FIELDS]
)

MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("message_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

DECODED_EVENTS = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("message_offset", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in EVENT_FIELDS[2:]]
)

OCCUPANCY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("exhibition_id", T.StringType()),
        T.StructField("room_id", T.StringType()),
        T.StructField("active_visitors", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("submissions_started", T.LongType()),
    ]
)

# The aggregate window message: bounds travel as 'yyyy-MM-dd HH:mm:ss' text.
OCCUPANCY_MESSAGE = T.StructType(
    [
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
    ]
    + OCCUPANCY.fields[2:]
)

SERVING_OCCUPANCY = T.StructType(OCCUPANCY.fields + [T.StructField("inserted_at", T.TimestampType())])

ENGAGEMENT_MART = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("exhibition_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("student_count", T.LongType()),
        T.StructField("artwork_count", T.LongType()),
        T.StructField("avg_moderation_score", T.DoubleType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
    ]
)

LINEAGE = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
        T.StructField("outputs", T.ArrayType(T.StringType())),
        T.StructField("extra", T.MapType(T.StringType(), T.StringType())),
    ]
)
