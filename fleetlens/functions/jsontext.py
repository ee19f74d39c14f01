"""JSON text columns: validation, array elements and object fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.lists import col_of


#: Only JSON as the standard has it: no single quotes, no NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARK = "end of text"


def array_elements(text: Column | str) -> Column:
    """Elements of a JSON array as compact JSON text, or null.

    Null unless the text (blanks around it ignored) is exactly one valid JSON
    array: objects, HTML, ``''``, truncated text and several arrays in a row give
    null. String elements come back without their quotes, but those that would
    then look like an object keep one in front.
    """
    text = col_of(text)
    # In front of a mark in another array, so that nothing can follow the value or close the array early.
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')), "array<string>", _STRICT)
    first = F.when((F.size(whole) == 2) & (F.get(whole, F.lit(1)) == _MARK) & F.ltrim(F.regexp_replace(text, r"^\s+", "")).startswith("["),
                   F.get(whole, F.lit(0)))
    elements = F.from_json(first, "array<string>", _STRICT)
    kinds = F.from_json(first, "array<variant>", _STRICT)
    told_apart = F.zip_with(elements, kinds, lambda element, kind: F.when(
        element.startswith("{") & (F.schema_of_variant(kind) == "STRING"), F.concat(F.lit('"'), element))
        .otherwise(element))
    return F.when(first.contains('"{') | F.lower(first).contains(r"\u007b"), told_apart).otherwise(elements)


def string_field(value: Column) -> Column:
    """A field parsed as ``variant``, if it is a JSON string; else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_object(element: Column | str) -> Column:
    """True when an element of :func:`array_elements` is a JSON object."""
    element = col_of(element)
    return (element.startswith("{")
            & F.from_json(element, "map<string,string>").isNotNull())


def object_fields(element: Column | str, ddl: str) -> Column:
    """Parse an object element into a struct; null for non-objects."""
    element = col_of(element)
    return F.when(is_object(element), F.from_json(element, ddl))


def json_value(value: Column) -> Column:
    """A ``variant`` as text that is the same for equal JSON values, whatever their spacing and key order.

    Null for JSON null, as for a missing value.
    """
    return F.when(~F.is_variant_null(value), F.to_json(value))
