"""Strict JSON payload parsing with Spark's native parser, avoiding Python UDFs.

By default, ``from_json`` is too permissive for monetary amounts and IDs, in three ways:

* It converts unquoted numbers through floating point, which loses precision.
* It returns a nested object as text, indistinguishable from a string that contains braces.
* It ignores trailing content after the first object.

To fix the first two, every scalar value is rewritten as a string with a marker prefix before
parsing: ``{"id": 1.50, "tags": []}`` becomes ``{"id": "=1.50", "tags": []}``. To fix the third,
the payload is parsed as the first element of an array whose second element must be a sentinel.

The parser's size limits are also too strict. The nesting depth and value length limits are raised.
The field name length limit is not configurable, so potentially long names are parsed as values.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

SCALAR_MARKER = "="
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}

# Each match starts where the previous one ended, so string contents are never mistaken for syntax.
# Repetition is possessive, which keeps time linear and stack use constant for any payload size.
STRING = r'"(?:[^"\\]++|\\.)*+"'
NEXT_SCALAR_PATTERN = rf"""(?x) \G
    ( (?: {STRING}                    # Group 1 passes over strings,
        | [^":]++                     # other text,
        | :(?!\s*+["\dtf-])           # and colons that no scalar follows,
      )*+ :\s*+ )                     # up to a colon that one does.
    (?: " ((?:[^"\\]++|\\.)*+) "      # Group 2 is the inside of a string,
      | ( -?(?:0|[1-9]\d*+) (?:\.\d++)?+ (?:[eE][+-]?\d++)?+
        | true | false ) )            # group 3 a bare number or boolean.
"""
# Group 2 captures the field name, and group 3 captures its value if it is null.
NEXT_NAME_PATTERN = (
    rf'\G((?:[^"]++|{STRING}(?!\s*+:))*+)({STRING})(?=\s*+:\s*+(null)?+)'
)
NEXT_LONG_NAME_PATTERN = (
    rf'\G((?:[^"]++|{STRING}(?!\s*+:)|"(?:[^"\\]|\\.){{0,1000}}+")*+)({STRING})'
)
NEXT_OPENING, NEXT_CLOSING = (
    rf'\G((?:[^"{brace}]++|{STRING})*+)\{brace}' for brace in "{}"
)


def with_declared_fields(records: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Add ``fields``, a struct of the ``field_names`` parsed from ``payload``.

    The struct is null unless the payload is exactly one JSON object. Read its values with
    ``extract_scalar_text``.
    """
    without_long_names = F.regexp_replace(
        "payload", NEXT_LONG_NAME_PATTERN, '$1"":$2,""'
    )
    marked_json = F.regexp_replace(
        without_long_names, NEXT_SCALAR_PATTERN, f'$1"{SCALAR_MARKER}$2$3"'
    )
    parsed = F.from_json(
        _wrap_in_array(marked_json, '{"_end":"%d"}'),
        _object_array_schema(*field_names),
        STRICT_JSON_OPTIONS,
    )
    return _with_parsed_fields(records, parsed, F.get("_parsed", 1))


def with_all_fields(records: DataFrame) -> DataFrame:
    """Add ``fields``, an ordered array of each top-level field's ``name`` and ``null`` indicator.

    Every object is rewritten as an array with one object per field. The parser then validates and
    skips the values, regardless of nesting depth.
    """
    with_open_brackets = F.regexp_replace("payload", NEXT_OPENING, "$1[{")
    array_json = F.regexp_replace(with_open_brackets, NEXT_CLOSING, "$1}]")
    per_field_json = F.regexp_replace(
        array_json, NEXT_NAME_PATTERN, '$1"":0},{"name":$2,"null":"$3",""'
    )
    json_if_object = F.when(F.col("payload").rlike(r"\A\s*+\{"), per_field_json)
    schema = ArrayType(_object_array_schema("name", "null"))
    parsed = F.from_json(
        _wrap_in_array(json_if_object, '[{"_end":"%d"}]'), schema, STRICT_JSON_OPTIONS
    )
    return _with_parsed_fields(records, parsed, F.get(F.get("_parsed", 1), 0))


def extract_scalar_text(field: Column) -> Column:
    """Return a scalar's exact text, quoted or not, or null for JSON null, objects and arrays."""
    return F.when(
        field.startswith(SCALAR_MARKER), F.substr(field, F.lit(len(SCALAR_MARKER) + 1))
    )


def _object_array_schema(*field_names: str) -> ArrayType:
    return ArrayType(
        StructType([StructField(name, StringType()) for name in (*field_names, "_end")])
    )


def _wrap_in_array(json: Column, sentinel_template: str) -> Column:
    """Wrap ``json`` in an array that ends with a sentinel containing the payload's hash.

    A payload would have to contain its own hash to close the array early and forge the sentinel.
    """
    prefix, suffix = sentinel_template.split("%d")
    return F.concat(
        F.lit("["), json, F.lit(f",{prefix}"), _payload_hash(), F.lit(f"{suffix}]")
    )


def _payload_hash() -> Column:
    return F.xxhash64("payload").cast("string")


def _with_parsed_fields(
    records: DataFrame, parsed: Column, sentinel: Column
) -> DataFrame:
    fields = F.when(sentinel["_end"] == _payload_hash(), F.get("_parsed", 0))
    return (
        records.withColumn("_parsed", parsed)
        .withColumn("fields", fields)
        .drop("_parsed")
    )
