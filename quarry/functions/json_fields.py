"""Reading fields straight from JSON text, without a declared schema.

The text is parsed once into a VARIANT; each field is then read by path, and
returned only when the stored value has the requested kind, so a number stored
as text, or text stored as a number, reads as null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KINDS = {
    "bigint": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "int": ("BIGINT", "INT", "SMALLINT", "TINYINT"),
    "string": ("STRING",),
    "double": ("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT"),
}


def parse_variant(text: Column) -> Column:
    """VARIANT of the text; null when it is not valid JSON."""
    return F.try_parse_json(text)


def field(variant: Column, path: str, kind: str) -> Column:
    """Value at ``path`` (``$.a.b[0].c``) when it has JSON kind ``kind``, else null."""
    raw = F.try_variant_get(variant, path, "variant")
    stored = F.schema_of_variant(raw)
    return F.when(stored.isin(*_KINDS[kind]), F.try_variant_get(variant, path, kind))


def json_object(text: Column) -> Column:
    """VARIANT of text that is exactly one JSON object; null for arrays, single values and objects with text behind them.

    The text is read as the first of two array elements, so that anything behind the object breaks the array or
    changes its length.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(", {}]")))
    first, second, third = (F.try_variant_get(pair, f"$[{i}]", "variant") for i in range(3))
    return F.when(F.schema_of_variant(first).startswith("OBJECT") & second.isNotNull() & third.isNull(), first)


def variant_schema(variant: Column, rows: DataFrame) -> T.DataType | None:
    """The type that holds every value of a VARIANT column, in one distributed pass; None without values.

    Values that no other type holds keep the type VARIANT.
    """
    found = rows.where(variant.isNotNull()).agg(F.schema_of_variant_agg(variant), F.count("*")).first()
    if not found[1]:
        return None
    # Names in backquotes may hold any text.
    return T.DataType.fromDDL(re.sub(r"`(?:[^`]|``)*`|OBJECT<", lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], found[0]))


#: Names of the types of leaves; whatever no other type holds is read as text.
_LEAF_NAMES = {T.LongType: "bigint", T.IntegerType: "bigint", T.ShortType: "bigint", T.ByteType: "bigint", T.DoubleType: "double",
               T.FloatType: "double", T.DecimalType: "double", T.BooleanType: "boolean"}


def leaf_fields(dtype: T.DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """``(path, type name)`` of every leaf: ``a.b`` for fields of an object, ``a[]`` for elements of an array."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from leaf_fields(f.dataType, f"{path}.{f.name}" if path else f.name)
    elif isinstance(dtype, T.ArrayType):
        yield from leaf_fields(dtype.elementType, f"{path}[]")
    else:
        yield path, _LEAF_NAMES.get(type(dtype), "string")
