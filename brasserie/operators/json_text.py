"""Strict reading of JSON text: one value and nothing after it, and fields of the expected type.

Spark's JSON functions stop after the first value and convert between types. So a text is read as the first
element of a list, with a known second one: only if that is found in its place was the text one value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

END = "end-of-value"
TEXT = ("STRING",)
NUMBER = ("BIGINT", "DOUBLE", "DECIMAL")
WHOLE = ("BIGINT",)
FLAG = ("BOOLEAN",)


def _closed(text: Column) -> Column:
    """The text as the first element of a list whose second is END."""
    return F.concat(F.lit("["), text, F.lit(f',"{END}"]'))


def document(text: Column) -> Column:
    """The JSON value of a text as a variant; null if the text is anything else."""
    part = lambda both, i, kind: F.try_variant_get(both, f"$[{i}]", kind)
    whole = lambda both: F.when((part(both, 1, "string") == END) & part(both, 2, "variant").isNull(), part(both, 0, "variant"))
    return F.get(F.transform(F.array(F.try_parse_json(_closed(text))), whole), F.lit(0))


def is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def fields(names: Iterable[str]) -> str:
    """The type of an object whose fields are left as they are."""
    return f"struct<{', '.join(f'{name}: variant' for name in names)}>"


def typed(value: Column, json_types: tuple[str, ...], spark_type: str) -> Column:
    """A value, null unless its JSON type is one of `json_types`."""
    # One look at the type for all of `json_types`: it is the costly part of reading a field. Decimals name their digits.
    found = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(found.isin(*json_types), F.try_variant_get(value, "$", spark_type))


def time(value: Column) -> Column:
    """A value that is a full ISO-8601 time."""
    text = typed(value, TEXT, "string")
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))


def list_of(text: Column, schema: str) -> Column:
    """A text that is one JSON list, by a fixed schema of the list."""
    alone = F.get_json_object(_closed(text), "$[1]") == END
    return F.when(text.rlike(r"^\s*\[") & alone, F.from_json(text, schema))
