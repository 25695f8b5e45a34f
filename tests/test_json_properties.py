"""The JSON-object test agrees with Python's strict JSON parser on mutated contacts."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from reglink.functions.json import is_json_object

# Made-up contact values, with characters that matter to JSON structure.
VALUES = st.text(alphabet='ab {}[]":,\\é', max_size=6)
OBJECTS = st.dictionaries(st.sampled_from(["street", "zip", "city"]),
                          st.one_of(VALUES, st.integers(-5, 99999), st.none(), st.lists(st.integers(0, 3), max_size=2)),
                          max_size=3)
SUFFIXES = st.sampled_from(["", " ", "}", "]", " x", "{}", '{"a":1}', "\n", ",", "[]", '"junk"', ' ""', ',"b"', ',{"a":1}',
                            '{"a":{"b":{"c":{"d":{"e":{"f":1}}}}}}'])


def _refuse(constant: str) -> None:
    raise ValueError(constant)


def python_is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text, parse_constant=_refuse), dict)
    except ValueError:
        return False


@st.composite
def mutated(draw):
    text = json.dumps(draw(OBJECTS), ensure_ascii=draw(st.booleans()))
    text = text.replace(*draw(st.sampled_from([("", ""), ('"', "'"), (" ", "\n"), ("a", "\t"), ("1", "NaN")])))
    cut = draw(st.integers(0, len(text)))
    return (text if draw(st.booleans()) else text[:cut]) + draw(SUFFIXES)


@settings(max_examples=4, deadline=None)
@given(st.lists(mutated(), min_size=100, max_size=200))
def test_matches_python_json(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    got = {r.i: r.ok for r in df.select("i", is_json_object("c").alias("ok")).collect()}
    assert got == {i: python_is_object(t) for i, t in enumerate(texts)}
