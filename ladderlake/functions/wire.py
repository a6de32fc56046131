"""Strict reading of JSON texts from the wire: the whole text must be one object, and a field must have its JSON type.

Casting a JSON value converts where it can (``1.7`` to 1, ``"true"`` to true, a number to
text), so each field's type is looked at before its value is taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON type of a value, by the type it is read as.
_JSON_TYPES = {
    "bigint": ["BIGINT"],
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "array<array<string>>": ["ARRAY<ARRAY<STRING>>", "ARRAY<VOID>"],  # VOID: the list is empty
}


def parse_json(text: Column | str) -> Column:
    """``text`` as a variant for :func:`is_object` and :func:`field`, null when it is not valid JSON as a whole.

    Spark's parser stops after the first value.  Inside brackets it has to read on to the
    end of the text.  Only a text that closes the brackets itself could still hide a rest;
    such a text is also tried inside braces, which it can't close at the same place.
    """
    text = F.col(text) if isinstance(text, str) else text
    hides_rest = text.rlike(r"\}\s*\]") & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNull()
    return F.when(~F.coalesce(hides_rest, F.lit(False)), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))


def is_object(parsed: str, path: str = "$") -> Column:
    """True when the text parsed into column ``parsed`` is one value and has an object at ``path``; never null."""
    one_value = F.expr(f"variant_get({parsed}, '$[1]', 'variant')").isNull()
    return one_value & F.expr(f"try_variant_get({parsed}, '$[0]{path[1:]}', 'struct<object_probe:int>')").isNotNull()


def field(parsed: str, path: str, dtype: str) -> Column:
    """The value at ``path`` as ``dtype``, null when it is missing or has another JSON type."""
    at = f"{parsed}, '$[0]{path[1:]}'"
    has_type = F.expr(f"schema_of_variant(variant_get({at}, 'variant'))").isin(_JSON_TYPES[dtype])
    return F.when(has_type, F.expr(f"try_variant_get({at}, '{dtype}')"))
