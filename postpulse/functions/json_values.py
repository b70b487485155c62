"""Column expressions over one raw feed line.

A feed line is expected to hold one JSON object.  Spark's ``try_parse_json``
gives a VARIANT but accepts text after the first complete value.  Each line is
therefore parsed as the first element of an array that ends with the line's own
hash.  Only when the line is *one JSON value* does the hash come second: a
second value in the line would stand there instead, and a line that closes the
array itself leaves the hash out.  One strict parse inside the JVM (no single
quotes, no raw control characters) settles both questions.

Field types are read with ``schema_of_variant`` on the located value:
``BIGINT`` is a JSON integer (``12.0`` parses as a decimal and ``1e5`` as a
double, so neither is an integer), ``STRING``, ``VOID`` (JSON null),
``OBJECT<...>`` and ``ARRAY<...>``.  An absent key, or a path through a
non-object parent, yields SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The INT32 range the lenient reader saturates to.
INT32_MIN = -2147483648
INT32_MAX = 2147483647


def parse_marked(line: Column) -> Column:
    """A VARIANT array of the line's value and the line's hash, NULL when that is not strict JSON."""
    mark = F.xxhash64(line).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark, F.lit("]")))


def value_of(marked: Column) -> Column:
    """The line's value as a VARIANT."""
    return F.try_variant_get(marked, "$[0]", "variant")


def is_one_json_value(line: Column, marked: Column) -> Column:
    """True when the line is exactly one JSON value with only white space around it."""
    return F.coalesce(F.try_variant_get(marked, "$[1]", "bigint") == F.xxhash64(line), F.lit(False))


def starts_as_object(line: Column) -> Column:
    """True when the first non-white-space character (JSON white space) is '{'."""
    return line.rlike(r"^[ \t\r\n]*\{")


def json_type(parsed: Column, path: str) -> Column:
    """Spark's type name of the JSON value at ``path``; NULL when absent.

    Objects and arrays are recognised by a cast to an empty struct or to an
    array of VARIANT and reported as ``OBJECT`` and ``ARRAY``, without walking
    their contents; scalars take the name ``schema_of_variant`` gives.
    """
    value = F.try_variant_get(parsed, path, "variant")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.try_variant_get(parsed, path, "struct<>").isNotNull(), F.lit("OBJECT"))
        .when(F.try_variant_get(parsed, path, "array<variant>").isNotNull(), F.lit("ARRAY"))
        .otherwise(F.schema_of_variant(value))
    )


def scalar_type(parsed: Column, path: str) -> Column:
    """The same as :func:`json_type`, cheaper where the value is usually neither an object nor an array."""
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def is_string(t: Column) -> Column:
    return F.coalesce(t == "STRING", F.lit(False))


def is_integer(t: Column) -> Column:
    return F.coalesce(t == "BIGINT", F.lit(False))


def is_number(t: Column) -> Column:
    return F.coalesce(t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def is_null(t: Column) -> Column:
    return F.coalesce(t == "VOID", F.lit(False))


def is_object(t: Column) -> Column:
    return F.coalesce(t.startswith("OBJECT"), F.lit(False))


def is_array(t: Column) -> Column:
    return F.coalesce(t.startswith("ARRAY"), F.lit(False))


def get_string(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, path, "string")


def get_long(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, path, "bigint")


def get_double(parsed: Column, path: str) -> Column:
    return F.try_variant_get(parsed, path, "double")


def array_size_at(parsed: Column, path: str) -> Column:
    """Element count of the JSON array at ``path``; NULL when it is not an array."""
    return F.size(F.try_variant_get(parsed, path, "array<variant>")).cast("bigint")


def narrow_count(value: Column) -> Column:
    """Truncate a double toward zero and saturate it to the INT32 range.  ``value`` must not be NULL."""
    return F.least(F.greatest(value, F.lit(float(INT32_MIN))), F.lit(float(INT32_MAX))).cast("bigint")


def clean_text(text: Column) -> Column:
    """Replace each comma, CR and LF with one space; length is unchanged.

    ``replace`` compares bytes; ``translate`` would make a string of every character.
    """
    for mark in ",\r\n":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return text


def length_codepoints(text: Column) -> Column:
    return F.length(text).cast("bigint")


def length_utf16(text: Column) -> Column:
    """UTF-16 code units: code points above U+FFFF count two; no byte-order mark."""
    return F.floor(F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")
