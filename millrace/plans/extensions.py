"""Jobs that run user-defined code through each of the extension points in ``operators.custom``."""

import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, unix_micros

from millrace.operators.counters import DELIVERY
from millrace.operators.counts import count_by_key
from millrace.operators.custom import (
    BatchFunction,
    Combiner,
    Reducer,
    Row,
    combine,
    filter_rows,
    flat_map_rows,
    run_per_batch,
)
from millrace.operators.external import split_with_script
from millrace.operators.grids import complete_grid
from millrace.operators.messages import LOG_ORDER, decode_messages, extract_api_events
from millrace.plans.inputs import API_TOPIC, read_topic_stream
from millrace.plans.sql import API_EVENTS_SQL, MESSAGES_SQL
from millrace.scripts import split_white_space
from millrace.sources.datasets import read_table
from millrace.streaming.reducing import OrderedReduction

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class _PayloadFieldExtractor:
    """A row function that returns the name and JSON type of each top-level field of ``message``."""

    # Creating a decoder costs as much as using it, and it cannot be pickled, so each task creates one lazily.
    decoder: json.JSONDecoder | None = None

    def __call__(self, row: Row) -> list[tuple[str, str]]:
        self.decoder = self.decoder or json.JSONDecoder(
            parse_int=float, parse_constant=_reject_json_constant
        )
        try:
            document = self.decoder.decode(row["message"] or "")
        except (ValueError, RecursionError):
            return []
        fields = document.items() if isinstance(document, dict) else []
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return [
            (name.encode(errors="replace").decode(), _JSON_TYPES[type(value)])
            for name, value in fields
        ]


def custom_function_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift with a row function that lists each payload's top-level fields and their JSON types.

    A misspelled or mistyped field appears as a row with a low count. Payloads that are not JSON objects are skipped.
    """
    messages = decode_messages(read_table(spark, data_dir, "message_log", spread=True))
    fields = flat_map_rows(
        messages,
        ["message"],
        _PayloadFieldExtractor(),
        "field_name STRING, json_type STRING",
    )
    return count_by_key(fields, ["topic", "field_name", "json_type"], "n_messages")


CUSTOM_FUNCTION_PAYLOAD_FIELDS_SQL = f"""WITH {MESSAGES_SQL},
fields AS (SELECT topic, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind FROM messages)
SELECT topic, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS n_messages
FROM fields GROUP BY ALL
"""


def _has_invalid_utf8(row: Row) -> bool:
    try:
        for raw_bytes in row.values():
            (raw_bytes or b"").decode()
    except UnicodeDecodeError:
        return True
    return False


def custom_filter_bad_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a row predicate to find messages whose key or payload is invalid UTF-8, and flag the invalid columns.

    Checks the raw bytes, since decoding would replace invalid ones with U+FFFD. Null and empty values are valid.
    """
    message_log = read_table(spark, data_dir, "message_log", spread=True)
    invalid_messages = filter_rows(
        message_log, ["msg_key", "payload"], _has_invalid_utf8
    )
    flags = [
        is_valid_utf8(col(column).cast("string")).eqNullSafe(False).alias(flag)
        for column, flag in (("msg_key", "bad_key"), ("payload", "bad_payload"))
    ]
    return invalid_messages.select("topic", "partition_id", "log_offset", *flags)


CUSTOM_FILTER_BAD_ENCODING_SQL = """
SELECT topic, partition_id, log_offset, msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL AS bad_key,
    payload IS NOT NULL AND try(decode(payload)) IS NULL AS bad_payload
FROM message_log WHERE bad_key OR bad_payload
"""

_COUNT_AND_SUMS = Combiner(
    schema="n_rows BIGINT, sum_units BIGINT, sum_amount DECIMAL(28,2)",
    value=lambda row: (1, row["units"] or 0, row["amount"] or 0),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2]),
    zero=(0, 0, Decimal("0.00")),
)


def custom_combiner_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each metric per batch attempt with a combiner, using its zero value for empty groups.

    Failed attempts are included so that attempts of the same batch can be compared.
    """
    keys = [*DELIVERY, "metric"]
    measurements = read_table(spark, data_dir, "metric_batches", spread=True).select(
        *keys, "units", "amount"
    )
    return combine(
        measurements,
        keys,
        _COUNT_AND_SUMS,
        groups=complete_grid(measurements, DELIVERY, ["metric"]),
    )


CUSTOM_COMBINER_METRIC_TOTALS_SQL = """
WITH deliveries AS (SELECT DISTINCT txid, attempt FROM metric_batches),
grid AS (SELECT *, unnest((SELECT list(DISTINCT metric) FROM metric_batches)) AS metric FROM deliveries)
SELECT g.*, count(m.txid) AS n_rows, coalesce(sum(units), 0)::BIGINT AS sum_units,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS sum_amount
FROM grid g
LEFT JOIN metric_batches m ON g.txid = m.txid AND g.attempt = m.attempt AND g.metric IS NOT DISTINCT FROM m.metric
GROUP BY ALL
"""


def _merge_type_changes(earlier: tuple, later: tuple) -> tuple:
    n_earlier, first_type, type_before, changes_before = earlier
    n_later, type_after, last_type, changes_after = later
    if not n_earlier:
        return later
    return (
        n_earlier + n_later,
        first_type,
        last_type,
        changes_before + (type_before != type_after) + changes_after,
    )


_TYPE_CHANGES = Reducer(
    schema="n_messages BIGINT, first_type STRING, last_type STRING, n_changes BIGINT",
    first=(0, None, None, 0),
    step=lambda state, row: _merge_type_changes(
        state, (1, row["event_type"], row["event_type"], 0)
    ),
    join=_merge_type_changes,
)


def custom_reducer_sessions(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Aggregate each session's streamed events in arrival order with a reducer that tracks event type changes.

    Sessions never time out, duplicates are counted, and messages without an event type are skipped.
    """
    events = extract_api_events(read_topic_stream(spark, data_dir, API_TOPIC)).dropna(
        subset="event_type"
    )
    events = events.withColumn("arrived_at", unix_micros("arrived_at"))
    job = OrderedReduction(spark, folder, ["app_session_id"], LOG_ORDER, _TYPE_CHANGES)
    return job.run(events.select("app_session_id", *LOG_ORDER, "event_type")).results()


CUSTOM_REDUCER_SESSIONS_SQL = f"""WITH {API_EVENTS_SQL},
steps AS (
    SELECT app_session_id, event_type, row_number() OVER in_order AS step, lag(event_type) OVER in_order AS type_before
    FROM api WHERE event_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY app_session_id ORDER BY arrived_at, partition_id, log_offset)
)
SELECT app_session_id, count(*) AS n_messages, min_by(event_type, step) AS first_type,
    max_by(event_type, step) AS last_type, count(*) FILTER (event_type <> type_before) AS n_changes
FROM steps GROUP BY ALL
"""


def _accumulate_word(
    state: tuple[int, set[str]], row: Row, copies: int
) -> tuple[int, set[str]]:
    n_rows, words = state
    if row["word"] is not None:
        words.add(row["word"])
    return n_rows + copies, words


_DISTINCT_WORDS = BatchFunction(
    schema="n_rows BIGINT, n_words BIGINT",
    start=lambda: (0, set()),
    step=_accumulate_word,
    finish=lambda state: (state[0], len(state[1])),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
)


def custom_batch_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct words per batch with a batch function that emits its result after the last row.

    The row count includes duplicate rows and null words. No state is kept between batches.
    """
    words = read_table(spark, data_dir, "word_stream").select("txid", "word")
    return run_per_batch(words, ["txid"], ["word"], _DISTINCT_WORDS)


CUSTOM_BATCH_DISTINCT_WORDS_SQL = """
SELECT txid, count(*) AS n_rows, count(DISTINCT word) AS n_words FROM word_stream GROUP BY txid
"""


def external_splitter_word_count(
    spark: SparkSession,
    data_dir: str,
    *,
    script: str | None = None,
    interpreter: Sequence[str] = (),
) -> DataFrame:
    """Count words in the documents using an external tokenizer script, which splits on whitespace by default.

    Pass ``script`` to use a custom tokenizer, and ``interpreter`` if it is not written in Python. See
    ``split_with_script`` for the protocol the script must implement.
    """
    documents = read_table(spark, data_dir, "documents", spread=True).select("text")
    return count_by_key(
        split_with_script(
            documents, "text", script or split_white_space.__file__, interpreter
        ),
        ["word"],
    )


EXTERNAL_SPLITTER_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_extract_all(text, '[^[:space:]]+')) AS word FROM documents)
GROUP BY word
"""
