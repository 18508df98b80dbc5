"""Strict JSON parsing with Spark's VARIANT type.

``try_parse_json`` rejects single quotes, trailing commas, ``NaN`` and leading zeros, but it
accepts trailing text after the first value. Text that is one value parses both inside ``[`` ... ``]``, as
the only element, and as an object's member; no trailing text can close both brackets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_json(text: Column) -> Column:
    """The single JSON value held by ``text`` as a VARIANT, or null when it is not strict JSON."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    elements = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>"))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((elements == 1) & member.isNotNull(), F.try_variant_get(wrapped, "$[0]", "variant"))


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: ``OBJECT<...>``, ``STRING``, ``BIGINT``, ``VOID`` (JSON null)..."""
    return F.schema_of_variant(value)


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def member_type(obj: Column, name: str) -> Column:
    """Type of member ``name`` of a JSON object; null when the member is absent, ``VOID`` when null."""
    return F.schema_of_variant(F.try_variant_get(obj, _path(name), "variant"))


def member_string(obj: Column, name: str) -> Column:
    """Member ``name`` when it is a JSON string, else null (numbers are not turned into text)."""
    return F.when(member_type(obj, name) == "STRING", F.try_variant_get(obj, _path(name), "string"))


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT<"), F.lit(False))
