"""JSON kinds and truthiness over VARIANT values.

Bodies are parsed once with ``parse_wrapped``; these helpers then inspect
the parsed value without re-parsing. Kinds are ``missing`` (SQL null, such
as an absent key), ``null``, ``object``, ``array``, ``string``, ``number``
and ``boolean``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_wrapped(body: Column) -> Column:
    """A body parsed inside ``[[body], 1]``, for ``document`` to read.

    The parser takes the first document of a text and ignores what follows;
    inside the brackets, text after the document breaks them or adds elements.
    """
    return F.try_parse_json(F.concat(F.lit("[["), body, F.lit("\n],1]")))


def document(wrapped: Column, body: Column) -> Column:
    """VARIANT of the one JSON document of a body; null when the body is anything else.

    A body may end the brackets itself, as ``{}],1]`` does. One that could is
    parsed in other brackets too, which the same text cannot end.
    """
    whole = get(wrapped, "$[1]").isNotNull() & get(wrapped, "$[2]").isNull() & get(wrapped, "$[0][1]").isNull()
    other = F.try_parse_json(F.concat(F.lit('{"body":['), body, F.lit('\n],"end":1}')))
    closed = get(other, "$.end").isNotNull() & get(other, "$.body[1]").isNull()
    return F.when(whole & (~body.rlike(r"\]\s*,\s*1\s*\]") | closed), get(wrapped, "$[0][0]"))


def get(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (such as ``$.data`` or ``$[0]``), or null."""
    return F.try_variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    # Casting to an empty struct succeeds only for objects and reads no field.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def has_first(v: Column) -> Column:
    """True for an array with at least one element."""
    return get(v, "$[0]").isNotNull()


def kind(v: Column) -> Column:
    """The JSON kind of a VARIANT column (see module doc)."""
    # schema_of_variant walks the value, so it is reached only for scalars
    # and empty arrays, where it is cheap.
    scalar = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(is_object(v), F.lit("object"))
        .when(has_first(v), F.lit("array"))
        .when(scalar.startswith("ARRAY"), F.lit("array"))
        .when(scalar == "STRING", F.lit("string"))
        .when(scalar == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def object_size(v: Column) -> Column:
    return F.size(F.try_variant_get(v, "$", "map<string,variant>"))


def is_falsy(v: Column, k: Column) -> Column:
    """Python-style falsiness: absent, null, [], {}, "", 0 or false."""
    return (
        F.when(k.isin("missing", "null"), F.lit(True))
        .when(k == "array", ~has_first(v))
        .when(k == "object", object_size(v) == 0)
        .when(k == "string", F.try_variant_get(v, "$", "string") == "")
        .when(k == "number", F.try_variant_get(v, "$", "double") == 0)
        .when(k == "boolean", ~F.try_variant_get(v, "$", "boolean"))
        .otherwise(F.lit(False))
    )
