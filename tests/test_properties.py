"""Property tests: the parsing expressions against plain Python statements
of the same rules, over generated texts (one Spark job per property)."""

import datetime
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brigade.functions.parsing import lenient_double, lenient_long, parse_order_time

NUMBER_TEXT = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9])? ?\Z"),
    st.sampled_from(["x", "", "NaN", "free", "£4.05", "n/a", "1,5", "--1", "1e", ".", "inf"]),
    st.none(),
)

# A plain decimal number, written here independently of the library.
NUMBER = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _python_long(text):
    if text is None or not re.fullmatch(NUMBER, text.strip(" ")):
        return 0
    value = float(text.strip())
    return int(value) if math.isfinite(value) else 0


def _python_double(text):
    if text is None or not re.fullmatch(NUMBER, text.strip(" ")):
        return 0.0
    return float(text.strip())


SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=200))
def test_lenient_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", lenient_long("s").alias("l"), lenient_double("s").alias("d")).collect()
    for r in rows:
        assert r.l == _python_long(r.s), r.s
        assert r.d == _python_double(r.s), r.s


TIMES = st.tuples(
    st.integers(1, 31), st.integers(1, 12), st.integers(1990, 2030),
    st.one_of(st.none(), st.tuples(st.integers(0, 25), st.integers(0, 61), st.one_of(st.none(), st.integers(0, 61)))),
    st.booleans(),
)


def _text_and_expected(parts):
    day, month, year, clock, pad = parts
    fmt = "{:02d}" if pad else "{}"
    text = f"{fmt.format(day)}/{fmt.format(month)}/{year}"
    hour = minute = second = 0
    if clock is not None:
        hour, minute, sec = clock
        text += f" {fmt.format(hour)}:{minute:02d}"
        if sec is not None:
            text += f":{sec:02d}"
            second = sec
    try:
        expected = datetime.datetime(year, month, day, hour, minute, second)
    except ValueError:
        expected = None
    return text, expected


@SETTINGS
@given(st.lists(TIMES, min_size=1, max_size=200))
def test_order_time_matches_python_calendar(spark, parts):
    cases = [_text_and_expected(p) for p in parts]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_order_time("s").alias("t")).collect()}
    for text, expected in cases:
        assert got[text] == expected, text
