"""UTF-8 decoding, word tokenization and row fingerprinting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    rtrim,
    sha2,
    split,
    struct,
    to_json,
    unhex,
    when,
)

from millrace.arguments import require_one_of

DIALECTS = ("keep_empty", "drop_trailing", "white_space")

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": _TIMESTAMP_FORMAT,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, replacing malformed sequences with U+FFFD and preserving nulls."""
    return make_valid_utf8(col(column).cast("string"))


def words(column: str, dialect: str = "drop_trailing") -> Column:
    """Split a string column into an array of words, preserving nulls.

    ``keep_empty`` splits on every space and keeps all empty tokens. ``drop_trailing`` drops trailing empty tokens,
    although the empty string still yields one empty token. ``white_space`` splits on runs of ASCII whitespace.
    """
    require_one_of(DIALECTS, dialect=dialect)
    if dialect == "white_space":
        return regexp_extract_all(column, lit(r"[^ \t\n\x0B\f\r]+"), 0)
    if dialect == "keep_empty":
        return split(column, " ")
    only_spaces = col(column).startswith(" ") & (rtrim(column) == "")
    return when(only_spaces, array()).otherwise(split(rtrim(column), " "))


def fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of ``columns``, for use as a compact key in shuffles and streaming state."""
    if [dtype for _, dtype in df.select(*columns).dtypes] == ["string"]:
        # A single string column needs no serialization. Null maps to a sentinel byte that never occurs in UTF-8.
        content = coalesce(col(columns[0]).cast("binary"), lit(b"\xff"))
    else:
        content = to_json(struct(*columns), _TIMESTAMP_OPTIONS)
    return unhex(sha2(content, 256))
