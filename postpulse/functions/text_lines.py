"""Column expressions over one physical line of an exported CSV file.

The audit of the features export judges each physical line on its own, the
way a quick salvage script would: strip it, split off the last six fields and
parse the favorite count.  Quotes carry no meaning at this level.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it: ASCII tab through
# carriage return, the file/group/record/unit separators, space, next line,
# no-break space and the Unicode space separators and line/paragraph
# separators.  The zero-width space U+200B is not white space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

# The number of fields of a features record.
FEATURE_FIELDS = 7


def strip_white_space(line: Column) -> Column:
    """The line without leading and trailing Unicode white space."""
    return F.regexp_replace(line, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def split_from_right(line: Column, n_fields: int = FEATURE_FIELDS) -> Column:
    """Split at the last ``n_fields - 1`` commas; earlier commas stay in the first element.

    Reversing the text turns a right split into Spark's left split with a
    limit; each piece and the array are reversed back.  ``reverse`` works on
    code points, so astral characters survive both reversals.
    """
    pieces = F.split(F.reverse(line), ",", n_fields)
    return F.reverse(F.transform(pieces, lambda p: F.reverse(p)))


def integer_literal(field: Column) -> Column:
    """The field as BIGINT when it is a decimal integer literal, else NULL.

    Accepted: surrounding white space, one leading sign, ASCII digits with
    single underscores between digits.  Values outside 64 bits give NULL.
    """
    pattern = f"^{WHITE_SPACE_CLASS}*[+-]?[0-9]+(_[0-9]+)*{WHITE_SPACE_CLASS}*$"
    digits = F.regexp_replace(field, f"_|{WHITE_SPACE_CLASS}", "")
    return F.when(field.rlike(pattern), digits.try_cast("bigint"))
