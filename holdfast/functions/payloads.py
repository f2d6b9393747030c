"""Strict JSON parsing using Spark's variant type.

``from_json`` is too permissive for validation: it coerces numbers to strings, accepts single
quotes and ignores trailing content after the first value. A variant preserves JSON types.

The variant parser also stops after the first value, so each payload is wrapped as ``[text, hash]``.
The hash is the second element only if exactly one value precedes it. A payload cannot spoof this,
because it would have to contain its own hash.

The variant parser rejects very deep nesting and very long numbers, field names and strings. Only
long payloads that it rejects fall back to a Python parser.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StringType

from holdfast.functions.oversized_json import outlines_as_variants
from holdfast.functions.text import map_lookup

_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Payloads shorter than this cannot hit any of the variant parser's limits.
_MIN_OVERSIZED_LENGTH = 1000


def with_parsed_json(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse ``text`` into ``output_col``, in the wrapped form that this module's functions expect.

    Each parse runs in a single-row generator. Spark does not push filters or projections into
    generators, so the text is parsed once, however often the result is referenced.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    oversized = F.when(
        F.isnull(output_col) & (F.octet_length(text) >= _MIN_OVERSIZED_LENGTH), wrapped
    )
    fallback = F.pandas_udf(outlines_as_variants, "variant")(oversized)
    df = df.withColumn(output_col, F.explode(F.array(F.try_parse_json(wrapped))))
    return df.withColumn(
        output_col, F.explode(F.array(F.coalesce(output_col, fallback)))
    )


def is_object(parsed: Column, text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object; never null."""
    is_single_value = F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(text)
    )
    return is_single_value & F.try_variant_get(parsed, "$[0]", "struct<>").isNotNull()


def object_fields(parsed: Column) -> Column:
    """Return a map of top-level field names to their variant values."""
    return F.try_variant_get(parsed, "$[0]", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return map_lookup(variant_type, _JSON_TYPES, default="number")


def _get_field(parsed: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(parsed, f"$[0].{name}", data_type)


def has_value(parsed: Column, name: str) -> Column:
    """Return whether a field is present and not JSON ``null``."""
    return _get_field(parsed, name, "string").isNotNull()


def typed_value(parsed: Column, name: str, data_type: DataType) -> Column:
    """Extract a field as ``data_type``; null unless its JSON value matches without coercion."""
    # Any variant value casts to string, but only a JSON string casts to binary.
    text = _get_field(parsed, name, "binary").cast("string")
    match data_type:
        case StringType():
            return text
        case DateType():
            return F.regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")
        case IntegerType():
            is_integer = (
                F.schema_of_variant(_get_field(parsed, name, "variant")) == "BIGINT"
            )
            return F.when(is_integer, _get_field(parsed, name, "int"))
    raise TypeError(f"No JSON form is defined for {data_type.simpleString()} columns")
