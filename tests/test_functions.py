"""Typing functions against plain-Python readings of the same rules."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.functions.listing import euro_price, size_value
from storelens.functions.numbers import integer_part, parse_number

# Java's \s: ASCII blanks only.
BLANKS = " \t\n\x0b\f\r"
NUMBER = re.compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")
SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}


def number_rule(text):
    if text is None:
        return None
    if NUMBER.fullmatch(text):
        return float(text.strip(BLANKS))
    return SPECIAL.get(text.strip(BLANKS))


def integer_rule(text):
    m = re.fullmatch(r"([+-]?[0-9]+)([.][0-9]*)?", text or "")
    if text is None or not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


number_texts = st.one_of(
    st.from_regex(r"\A\s?[+-]?[0-9]{0,6}[.]?[0-9]{0,4}([eE][+-]?[0-9]{1,2})?\s?\Z"),
    st.sampled_from(["NaN", " NaN", "nan", "inf", "Infinity", "-Infinity", "+Infinity", "n/a",
                     "0,25", "", " ", "—", "None", "1e-1", "3.0M", "1,234", "+", "."]),
    st.text(max_size=8),
    st.none(),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=40))
def test_number_and_integer_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_number("t").alias("d"), integer_part("t").alias("i")).collect()
    for text, row in zip(texts, rows):
        assert same(row.d, number_rule(text)), text
        assert row.i == integer_rule(text), text


def test_every_cent_price(spark):
    """$0.00 to $999.99: euros are the double product rounded half-up on its decimal form."""
    df = spark.range(100000).selectExpr(
        "id", "concat('$', cast(floor(id / 100) as string), '.', lpad(cast(id % 100 as string), 2, '0')) AS p"
    )
    got = {r.id: r.e for r in df.select("id", euro_price("p").alias("e")).collect()}
    for cents, value in got.items():
        product = (cents / 100) * 0.9
        want = float(Decimal(repr(product)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert value == want, cents


def test_size_suffix_rule(spark):
    cases = {"19M": 19.0, "8.5M": 8.5, "1.2G": 1.2, "512K": 512.0, "201k": 0.0, "19.5 MB": 0.0,
             "Varies with device": 0.0, "1,000+": 0.0, "xM": None, "MM": None, "2MM": 2.0, "1K5K": 15.0}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", size_value("s").alias("v")).collect()}
    assert got == cases
