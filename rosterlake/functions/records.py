"""Strict JSON parsing, classification and serialization of user records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_entries,
    md5,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from rosterlake.schemas import STRING, USER_FIELDS, schema_of

# Spark accepts these two extensions by default; standard JSON allows neither.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Listed individually because Java's regex engine matches a character list twice as fast as a range.
_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(0x20))
_UNESCAPED = rf'(?>[^"\\{_CONTROL_CHARACTERS}]*)'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRING_BODY = f"{_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+"
_STRING = f'"{_STRING_BODY}"'
_PLAIN_MEMBER = rf'(?!"id": ?null)"[a-z_]{{1,64}}+": ?(?:{_STRING}|null)'
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:, ?{_PLAIN_MEMBER})*+\}}\z"
# Well below the maximum string length that Spark's JSON parser accepts.
_MAX_PLAIN_OBJECT_BYTES = 2**20
# Each match is anchored to the end of the previous one, so none can start inside a string.
_NEXT_STRING_VALUE = rf'\G((?:[^"]+|{_STRING}(?=[ \t\r\n]*+:))*+){_STRING}'
# Numbers that Spark would reformat: those with a fraction or an exponent, and negative zero.
_INEXACT_NUMBER = r"[:,\[][ \t\r\n]*+(?:-?\d++[.eE]|-0)"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=[ \t\r\n]*+[,\]}}])'
# Prefix for numbers quoted to survive parsing unchanged. Most values are too short to contain it.
_NUMBER_SENTINEL = "rosterlake-number-5f1c0a7e93b64d28a1e7c4b09d3f6e82:"


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so Spark does not inline it into downstream filters."""
    return explode(array(value))


def with_record(
    rows: DataFrame, text: Column, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Parse the leading JSON object in ``text`` and add ``is_object`` and ``fields`` as columns.

    Field names must match exactly, and duplicate keys resolve to the last value. Non-string values
    are returned as JSON text, with numbers in their original format. Trailing text is ignored.
    If the object is malformed, all fields are null, including those before the syntax error.
    """
    schema = schema_of(**dict.fromkeys(fields, STRING), _flawed=STRING)
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_flawed"}
    record = col("_record")
    parsed = from_json(_quote_numbers(text), schema, options)
    values = {name: _unquote_numbers(record[name]) for name in fields}
    return (
        rows.withColumn("_record", evaluate_once(parsed))
        .withColumn("is_object", record.isNotNull() & record["_flawed"].isNull())
        .withColumns({name: when(col("is_object"), values[name]) for name in fields})
        .drop("_record")
    )


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only JSON whitespace."""
    return text.rlike(r"\A[ \t\r\n]*\z")


def is_plain_record(text: Column) -> Column:
    """Check whether ``text`` is a flat JSON object of strings and nulls with a non-null id.

    This fast path covers nearly all records and is several times faster than parsing. It can give
    false negatives: text that fails the check may still be a valid record and must be parsed.
    """
    is_candidate = (octet_length(text) <= _MAX_PLAIN_OBJECT_BYTES) & text.contains(
        '"id":'
    )
    return when(is_candidate, text.rlike(_PLAIN_OBJECT)).otherwise(False)


def is_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON value, ignoring whitespace.

    Spark's parser stops after the first value, so the text is wrapped in an array, followed by
    its own MD5 digest. The digest is parsed as the second and last element only if the text is
    a single complete value.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',"'), digest, lit('"]'))
    items = from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    is_single_value = F.slice(items, 2, 2).eqNullSafe(array(digest))
    return coalesce(when(is_plain_record(text), True), is_single_value)


def json_shape(text: Column) -> Column:
    """Replace JSON string values with empty strings, preserving keys, types and syntax errors."""
    return regexp_replace(text, _NEXT_STRING_VALUE, '$1""')


def member_types(text: Column) -> Column:
    """Return ``(field_name, json_type)`` for each member of a valid object, including duplicate keys.

    ``"1"`` and ``1`` are indistinguishable when parsed as strings, so every string literal is first
    prefixed with ``s``. The first character of each value then identifies its type.
    """
    prefixed = regexp_replace(text, f'"({_STRING_BODY})"', '"s$1"')
    members = map_entries(
        from_json(prefixed, "map<string,string>", _STRICT_JSON_OPTIONS)
    )

    def describe_member(member: Column) -> Column:
        first_char = substring(member["value"], 1, 1)
        json_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = substr(member["key"], lit(2))
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    return transform(members, describe_member)


def record_to_json() -> Column:
    """Serialize the row's user fields as a JSON object, including null fields."""
    return to_json(struct(*USER_FIELDS), {"ignoreNullFields": "false"})


def to_single_line(address: Column) -> Column:
    """Replace each newline in ``address`` with a comma and a space."""
    return replace(address, lit("\n"), lit(", "))


def _quote_numbers(text: Column) -> Column:
    quoted = regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_SENTINEL}$2"')
    return when(text.rlike(_INEXACT_NUMBER), quoted).otherwise(text)


def _unquote_numbers(value: Column) -> Column:
    unquoted = regexp_replace(value, f'"?{_NUMBER_SENTINEL}([^"]*)"?', "$1")
    return when(value.contains(_NUMBER_SENTINEL), unquoted).otherwise(value)
