"""Strict reading of JSON text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.jsontext import array_elements, object_fields, string_field


@pytest.mark.parametrize("body, elements", [
    ('[1] [2]', None), ('[{"entityId":"A"}] junk]', None), ("['a']", None), ("[NaN]", None), ("", None),
    ("{}", None), ('[{"a":1', None), ("1", None), ("[1],[2]", None), (None, None),
    ("[1]]", None), ("[1]] junk", None), ("[]]", None), ('[{"entityId":"A"}]]', None), ("[1]}", None), ("[1],", None),
    ('["end of text"]', ["end of text"]),  ("[]", []),
    (' \n[ {"a": 1} , 2 ]\n', ['{"a":1}', "2"]), ('["{\\"a\\":1}", {"a":"{"}]', ['"{"a":1}', '{"a":"{"}']),
])
def test_only_one_whole_array_has_elements(spark, body, elements):
    row = spark.createDataFrame([(body,)], "body string").select(array_elements("body").alias("found")).first()
    assert row.found == elements


def test_only_objects_have_fields_and_only_strings_are_text(spark):
    text = r'["{\"id\":\"X\"}", {"id": "Y"}, {"id": 5}, "Z"]'
    rows = spark.createDataFrame([(text,)], "body string").select(F.explode(array_elements("body")).alias("one"))
    found = rows.select(string_field(object_fields("one", "id variant")["id"]).alias("id")).collect()
    assert [r.id for r in found] == [None, "Y", None, None]
