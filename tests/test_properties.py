"""Column functions agree with plain-Python statements of the same rules on random text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from fundlens.functions import text

ALPHABET = st.sampled_from(list("aB/ |,;.-+eE019 \t éÜ"))
TEXT = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))

NUMERAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def key_rule(s):
    return None if s is None else s.strip(" /").lower()


def first_token_rule(s):
    if s is None:
        return None
    for sep in ("|", ",", ";"):
        if sep in s:
            return s.split(sep)[0].strip(" ").lower()
    return s.strip(" ").lower()


def amount_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not NUMERAL.fullmatch(t):
        return None
    return float(t)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_column_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        text.normalize_key("s").alias("k"),
        text.first_token("s").alias("p"),
        text.parse_amount("s").alias("a"),
    ).collect()
    for v, r in zip(values, rows):
        assert r["k"] == key_rule(v), v
        assert r["p"] == first_token_rule(v), v
        assert r["a"] == amount_rule(v), v
