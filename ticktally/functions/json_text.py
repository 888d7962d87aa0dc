"""Strict JSON parsing, and serialization that preserves nulls and value types."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# The number grammar of RFC 8259.
NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value.

    Such objects are valid JSON, but Spark's variant parser rejects them without this setting.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number as a double. Return null for anything else, including quoted numbers."""
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def is_json(text: Column) -> Column:
    """Check whether the entire text is a single valid JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed
    as the first element of an array whose second element must match the text's checksum.
    """
    checksum = xxhash64(text).cast("string")
    parsed = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(checksum)


def parse_object(text: Column, fields: str) -> Column:
    """Parse a single JSON object into a struct of string or variant ``fields``, or null if invalid.

    Trailing content is detected with a checksum, as in ``is_json``.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit('{"pair":['), text, lit(',{"_seal":"'), checksum, lit('"}]}'))
    schema = f"pair array<struct<{fields}, _seal string>>, flawed string"
    parsed = from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    is_valid = (get(parsed["pair"], 1)["_seal"] == checksum) & parsed["flawed"].isNull()
    return when(is_valid, get(parsed["pair"], 0))


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def member(parent: Column, name: str) -> Column:
    """Return a variant's field, or null if the variant is not an object or the field is missing."""
    return try_variant_get(parent, f"$.{name}", "variant")


def as_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return a variant's value if it is a 64-bit integer (no fraction or exponent), else null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_number(value: Column) -> Column:
    """Return a variant's value as a double if it is a JSON number, otherwise null."""
    is_numeric = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_numeric, value.try_cast("double"))


def json_object(*fields: Column | str) -> Column:
    """Serialize the columns as a compact JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def json_wrap(name: str, text: Column) -> Column:
    """Wrap the JSON value in ``text`` in a single-line JSON object under the key ``name``.

    The value is embedded as raw JSON to preserve its type and precision. Invalid JSON is encoded
    as a string, so that a malformed reading cannot corrupt a message.
    """
    is_valid = parse_json_number(text).isNotNull() | is_json(text)
    wrapped = concat(lit(f'{{"{name}":'), translate(text, "\r\n", "  "), lit("}"))
    return when(is_valid, wrapped).otherwise(json_object(text.alias(name)))
