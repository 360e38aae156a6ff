"""Typed extraction of top-level JSON fields. Malformed input yields null instead of an error.

A string field must reject the number 12, and an integer field must accept 7.9 but not "7.9". Documents are therefore
parsed to Spark's variant type, which preserves each value's JSON type. Inspecting that type is more expensive than
parsing, so fields are read as text and the type is checked only when the text is ambiguous.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Builds a field's typed value from its text and variant representations.
FieldReader = Callable[[Column, Column], Column]

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Matches the text representation of non-string JSON values.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[{\[]|(?:true|false|-?Infinity|-?[0-9][0-9.E+-]*)\z)"


def string_field(text: Column, variant: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return when(
        ~text.rlike(_MAYBE_NON_STRING_PATTERN)
        | (schema_of_variant(variant) == "STRING"),
        text,
    )


def integer_field(text: Column, variant: Column) -> Column:
    """Read a 32-bit integer from a JSON number (truncated toward zero) or an optionally signed string of digits."""
    may_be_number = ~schema_of_variant(variant).isin("STRING", "BOOLEAN")
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).when(
        may_be_number, variant.try_cast("int")
    )


def with_json_fields(
    df: DataFrame, json_column: str, fields: Mapping[str, FieldReader], name: str
) -> DataFrame:
    """Extract ``fields`` from ``json_column`` into the struct ``name``, which is null unless the JSON is an object."""
    text_schema = StructType(
        [StructField(field, StringType()) for field in fields]
    ).toDDL()
    parsed = evaluate_once(df, "_document", try_parse_json(json_column))
    parsed = evaluate_once(
        parsed, "_texts", try_variant_get("_document", "$", text_schema)
    )
    texts, values = col("_texts"), []
    for field, reader in fields.items():
        variant = try_variant_get("_document", f'$["{field}"]', "variant")
        values.append(reader(texts[field], variant).alias(field))
    return evaluate_once(parsed, name, when(texts.isNotNull(), struct(*values))).drop(
        "_document", "_texts"
    )


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Spark inlines an ordinary column's expression into every downstream filter that references it. Generator output is
    not inlined, so the expression is wrapped in a generator that yields exactly one row.
    """
    return df.select("*", inline(array(struct(value.alias(name)))))
