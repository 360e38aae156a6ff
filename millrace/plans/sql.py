"""DuckDB SQL fragments shared by the jobs' reference queries, which define the expected results in tests."""

from millrace.plans.inputs import API_TOPIC, PAGE_TOPIC


def words_sql(text: str) -> str:
    """Return SQL that splits ``text`` into a list of words, dropping trailing empty strings."""
    return f"CASE WHEN {text} <> '' AND rtrim({text}, ' ') = '' THEN [] ELSE string_split(rtrim({text}, ' '), ' ') END"


def slot_sql(timestamp: str, bucket_seconds: int) -> str:
    """Return SQL for the start of the time bucket containing ``timestamp``, in epoch seconds."""
    return f"(floor(epoch_us({timestamp}) / {bucket_seconds * 1_000_000})::BIGINT * {bucket_seconds})"


def window_ends_sql(timestamp: str, length: int, slide: int) -> str:
    """Return SQL that produces one row with the end time of each sliding window containing ``timestamp``."""
    return f"to_timestamp({slot_sql(timestamp, slide)} + unnest(range({slide}, {length + 1}, {slide})))"


def text_sql(data: str) -> str:
    """Return SQL that decodes ``data`` as UTF-8, replacing malformed sequences with U+FFFD via a regex over its hex."""
    cont_byte = "[89AB]."
    prefix3 = f"E0[AB].|ED[89].|E[1-9ABCEF]{cont_byte}"
    prefix4 = f"F0[9AB].|F48.|F[123]{cont_byte}"
    valid_char = f"[0-7].|(C[2-9A-F]|D.){cont_byte}|({prefix3}){cont_byte}|({prefix4}){cont_byte}{cont_byte}"
    sequences = f"regexp_extract_all(hex({data}), '{valid_char}|({prefix4}){cont_byte}|{prefix3}|{prefix4}|..')"
    sanitized = f"list_transform({sequences}, lambda p: if(regexp_full_match(p, '{valid_char}'), p, 'EFBFBD'))"
    return f"coalesce(try(decode({data})), decode(unhex(array_to_string({sanitized}, ''))))"


def _string_sql(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN json_extract_string(doc, '$.{field}') END"


def _integer_sql(field: str) -> str:
    json_type = f"json_type(doc, '$.{field}')"
    text = f"json_extract_string(doc, '$.{field}')"
    is_numeric = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match({text}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_numeric} THEN try_cast(trunc(try_cast({text} AS DOUBLE)) AS INTEGER) END"


MESSAGES_SQL = f"""
texts AS (SELECT *, {text_sql("payload")} AS message FROM message_log),
messages AS (
    SELECT *, CASE WHEN json_valid(message) AND regexp_matches(message, '^\\s*[{{]') THEN message END AS doc FROM texts
)"""

API_EVENTS_SQL = f"""{MESSAGES_SQL},
api_fields AS (
    SELECT *, {_integer_sql("userId")} AS f1, {_string_sql("appSessionId")} AS f2, {_integer_sql("eventId")} AS f3,
        {_string_sql("eventType")} AS own_type, {_string_sql("timestamp")} AS f5
    FROM messages WHERE topic = '{API_TOPIC}'
),
api AS (
    SELECT *, list_position([f1 IS NULL, f2 IS NULL, f3 IS NULL, own_type IS NULL, f5 IS NULL, true], true) AS stop,
        try_cast(regexp_extract_all(f5, '[(]([0-9]+)', 1)[-1] AS BIGINT) AS epoch_second,
        coalesce(f1, -1) AS user_id, if(stop > 2, f2, NULL) AS app_session_id, if(stop > 3, f3, -1) AS event_id,
        if(stop > 4, own_type, NULL) AS event_type,
        to_timestamp(if(stop > 5 AND epoch_second < 253402300800, epoch_second, NULL)) AS event_time
    FROM api_fields
)"""

PAGE_VIEWS_SQL = f"""{MESSAGES_SQL},
page_messages AS (
    SELECT *, {_integer_sql("time")} AS view_second, {_string_sql("pagename")} AS page_name,
        {_integer_sql("userid")} AS user_id, coalesce(user_id::VARCHAR, 'anonymous') AS visitor
    FROM messages WHERE topic = '{PAGE_TOPIC}'
),
views AS (SELECT * FROM page_messages WHERE view_second IS NOT NULL AND page_name IS NOT NULL)"""

FINAL_RANGES_SQL = """
final_ranges AS (
    SELECT * FROM batch_ranges
    QUALIFY row_number() OVER (PARTITION BY consumer, topic, partition_id, txid ORDER BY attempt DESC) = 1
)"""

IN_RANGE_SQL = (
    "m.topic = r.topic AND m.partition_id = r.partition_id"
    " AND m.log_offset >= r.start_offset AND m.log_offset < r.next_offset"
)
