"""Property checks of the per-line expressions against Python's own string methods."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import text_lines as TL

# characters that matter to stripping and splitting, plus astral and combining ones
ALPHABET = st.sampled_from(
    [",", " ", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", " ", "　", "​", '"', "a", "7", "é",
     "é", "\U0001F600", "_", "-"]
)
LINES = st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=1, max_size=150)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_strip_and_right_split_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    stripped = TL.strip_white_space(F.col("line"))
    out = df.select("i", stripped.alias("s"), TL.split_from_right(stripped).alias("fields")).collect()
    for r in out:
        expected = lines[r.i].strip()
        assert r.s == expected
        assert r.fields == expected.rsplit(",", 6)
