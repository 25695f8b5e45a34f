"""Reading contact and custom-field JSON."""

from __future__ import annotations

import pytest

from reglink.functions.json import contact_fields, is_json_object


@pytest.mark.parametrize(
    "text,ok",
    [
        ('{"a":1}', True),
        ('  {"a":"}{"}  ', True),
        ('{"a":"x\\"}"}', True),
        ("{}", True),
        ('{"a":1', False),
        ('{"a":1}}', False),
        ('{"a":1} x', False),
        ("[1]", False),
        ('"x"', False),
        ("", False),
        ("null", False),
        ("{'zip': '8000'}", False),
        ('{"street":"See\nweg"}', False),
        ('{"street":"See\tweg"}', False),
        ('{"zip":NaN}', False),
        ('{"a":1}]}', False),
    ],
)
def test_is_json_object(spark, text, ok):
    got = spark.createDataFrame([(text,)], "c string").select(is_json_object("c").alias("ok")).first().ok
    assert got is ok


def test_contact_fields_keep_text_and_case_sensitive_keys(spark):
    # A made-up contact with an escaped letter, a number and a key in the wrong case.
    text = '{"street":" Gr\\u00fcnweg ","streetNumber":12,"Zip":"8400","city":null,"phone":"1"}'
    got = spark.createDataFrame([(text,)], "contact string").select(contact_fields().alias("c")).first().c
    assert got.street == " Grünweg "
    assert got.streetNumber == "12"
    assert got.zip is None and got.city is None


@pytest.mark.parametrize(
    "text,ok",
    [
        ('{"a":1}{"b":2}', False),
        ('{"a":{"b":[1,{"c":2}]}}', True),
        ('{"a":[[[[[[1]]]]]]}', True),
        ('{"a":{"b":{"c":{"d":{"e":{"f":1}}}}}}', True),
        ('{"a":1} {}', False),
        ('{"a":"{}{}"}', True),
    ],
)
def test_is_json_object_structure(spark, text, ok):
    got = spark.createDataFrame([(text,)], "c string").select(is_json_object("c").alias("ok")).first().ok
    assert got is ok
