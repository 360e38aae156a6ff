"""Parse raw log messages into typed rows. All functions support batch and streaming and tolerate malformed input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit, when

from millrace.functions.json_fields import (
    evaluate_once,
    integer_field,
    string_field,
    with_json_fields,
)
from millrace.functions.text import decode_utf8
from millrace.functions.times import parse_dotnet_date

LOG_ORDER = ["arrived_at", "partition_id", "log_offset"]
UNKNOWN_ID = -1
ANONYMOUS = "anonymous"

# The JSON fields of an API event, in parsing order.
_API_FIELDS = {
    "userId": integer_field,
    "appSessionId": string_field,
    "eventId": integer_field,
    "eventType": string_field,
    "timestamp": string_field,
}
_PAGE_VIEW_FIELDS = {
    "time": integer_field,
    "userid": integer_field,
    "pagename": string_field,
}


def decode_messages(log: DataFrame) -> DataFrame:
    """Replace the binary ``payload`` column with its UTF-8 decoded text, ``message``."""
    return log.withColumn("message", decode_utf8("payload")).drop("payload")


def decode_keyed_messages(log: DataFrame) -> DataFrame:
    """Decode payloads and keys, adding ``keyed``, ``key_text`` and ``entry`` (a key-to-message map, null if no key)."""
    has_key = col("msg_key").isNotNull()
    messages = decode_messages(log).withColumns(
        {"keyed": has_key, "key_text": decode_utf8("msg_key")}
    )
    return messages.withColumn(
        "entry", when(has_key, create_map("key_text", "message"))
    ).drop("msg_key")


def extract_event_types(messages: DataFrame) -> DataFrame:
    """Add ``event_type`` from the JSON string field ``eventType`` in ``message``, defaulting to null."""
    parsed = with_json_fields(messages, "message", {"eventType": string_field}, "_json")
    return parsed.withColumn("event_type", col("_json.eventType")).drop("_json")


def extract_user_ids(messages: DataFrame) -> DataFrame:
    """Add ``user_id`` from the JSON integer field ``userId`` in ``message``, defaulting to -1."""
    parsed = with_json_fields(messages, "message", {"userId": integer_field}, "_json")
    return parsed.withColumn("user_id", coalesce("_json.userId", lit(UNKNOWN_ID))).drop(
        "_json"
    )


def extract_api_events(messages: DataFrame, time_unit: str = "seconds") -> DataFrame:
    """Add ``user_id, app_session_id, event_id, event_type, event_time`` and ``failure``.

    Fields are parsed in that order; the first missing or invalid field and all later ones default to -1 (IDs) or null.
    ``failure`` records where parsing stopped: ``not_json``, the JSON field's name, ``date`` if the timestamp string is
    not a valid date, or null on success.
    """
    json = col("_json")
    values = {}
    failure = when(json.isNull(), "not_json")
    prev_fields_valid = lit(True)
    for name in _API_FIELDS:
        values[name] = when(prev_fields_valid, json[name])
        failure = failure.when(json[name].isNull(), name)
        prev_fields_valid &= json[name].isNotNull()
    events = with_json_fields(messages, "message", _API_FIELDS, "_json").withColumns(
        {
            "user_id": coalesce(values["userId"], lit(UNKNOWN_ID)),
            "app_session_id": values["appSessionId"],
            "event_id": coalesce(values["eventId"], lit(UNKNOWN_ID)),
            "event_type": values["eventType"],
        }
    )
    events = evaluate_once(
        events, "event_time", parse_dotnet_date(values["timestamp"], time_unit)
    )
    return events.withColumn(
        "failure", failure.when(col("event_time").isNull(), "date")
    ).drop("_json")


def extract_page_views(messages: DataFrame) -> DataFrame:
    """Add ``view_second, visitor, page_name`` and a rejection ``reason``, which is null for a valid page view.

    A page view requires an integer ``time`` and a string ``pagename``; otherwise the reason is ``not_json``,
    ``bad_time`` or ``bad_pagename``. If ``userid`` is missing or invalid, the visitor defaults to ``anonymous``.
    """
    json = col("_json")
    reason = (
        when(json.isNull(), "not_json")
        .when(json["time"].isNull(), "bad_time")
        .when(json["pagename"].isNull(), "bad_pagename")
    )
    return with_json_fields(messages, "message", _PAGE_VIEW_FIELDS, "_json").select(
        *messages.columns,
        json["time"].alias("view_second"),
        coalesce(json["userid"].cast("string"), lit(ANONYMOUS)).alias("visitor"),
        json["pagename"].alias("page_name"),
        reason.alias("reason"),
    )


def valid_page_views(messages: DataFrame) -> DataFrame:
    """Return the messages that are valid page views, with their parsed fields."""
    return extract_page_views(messages).filter(col("reason").isNull()).drop("reason")
