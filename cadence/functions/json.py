"""Strict JSON decoding of topic records into typed columns.

A record decodes only when its value is UTF-8 text holding exactly one JSON object. Each
declared field is then taken only when its JSON type fits: a string where a string is
declared, a number for doubles, an integer for ints, an object for structs. Anything else
makes that one field NULL.

``from_json`` reads every declared field as a VARIANT, which keeps the JSON type of the value. The
parser compares keys unescaped, and of a repeated key the last value counts (of a declared object,
the last value that is an object). All of it runs inside the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMERIC = _INTEGRAL + ["DOUBLE", "FLOAT"]

# What Spark's JSON reader accepts beyond the standard.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """Binary payload as text; NULL when it is NULL or not valid UTF-8."""
    value = _col(value)
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def is_single_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object (white space around it allowed).

    Wrapping the text in brackets and asking for the array length rejects trailing content,
    a second object and broken JSON, which a plain parse of the first value would accept. A
    further item after the text shows brackets that the text itself closes. Single quotes are
    accepted by that count, so a strict parse has to succeed too.
    """
    text = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    strict = {**_STRICT, "columnNameOfCorruptRecord": "_broken"}
    broken = F.from_json(text, "_broken string", strict)["_broken"]
    return F.coalesce(text.rlike(r"^\s*\{") & alone & followed & broken.isNull(), F.lit(False))


def _fits(kind: T.DataType, type_name: Column) -> Column:
    if isinstance(kind, T.StringType):
        return type_name == "STRING"
    if isinstance(kind, (T.IntegerType, T.LongType)):
        return type_name.isin(_INTEGRAL)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return type_name.isin(_NUMERIC) | type_name.startswith("DECIMAL")
    raise TypeError(f"unsupported JSON field type {kind}")


def _retyped(schema: T.StructType, leaf: T.DataType) -> T.StructType:
    """The same names and nesting, with every innermost field of type ``leaf``."""
    return T.StructType([
        T.StructField(f.name, _retyped(f.dataType, leaf) if isinstance(f.dataType, T.StructType) else leaf)
        for f in schema.fields
    ])


def _typed(parsed: Column, schema: T.StructType) -> Column:
    """The declared types out of VARIANT fields, NULL where the JSON type doesn't fit."""
    fields = []
    for f in schema.fields:
        value = parsed[f.name]
        if isinstance(f.dataType, T.StructType):
            taken = F.when(value.isNotNull(), _typed(value, f.dataType))
        else:
            taken = F.when(_fits(f.dataType, F.schema_of_variant(value)),
                           F.try_variant_get(value, "$", f.dataType.simpleString()))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                taken = F.when(F.abs(taken) < float("inf"), taken)
        fields.append(taken.alias(f.name))
    return F.struct(*fields)


def decode_object(text: Column | str, schema: T.StructType) -> Column:
    """Struct of the declared fields of one JSON object; NULL unless the text is exactly one
    object. A number too large for its field is NULL, as one of the wrong type is. Expand it with
    ``select("col.*")`` in a later projection."""
    text = _col(text)
    parsed = F.from_json(text, _retyped(schema, T.VariantType()), _STRICT)
    # A one-item array binds the parsed value to a name, so that the text is parsed once for all fields.
    typed = F.transform(F.array(parsed), lambda p: _typed(p, schema))[0]
    return F.when(is_single_object(text), typed)


def bad_field_type(text: Column | str, decoded: Column, schema: T.StructType) -> Column:
    """True when a declared field (or a declared field of a declared object) is present with a
    non-null value that doesn't fit. ``decoded`` is :func:`decode_object` of ``text``.

    Read as text, every value but a JSON null is present; one that is missing from ``decoded`` did
    not fit.
    """
    text = _col(text)
    flat = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    objects = T.StructType([f for f in schema.fields if isinstance(f.dataType, T.StructType)])

    def inside(raw: Column) -> Column:
        return reduce(or_, [_lost(f.dataType, decoded[f.name], raw[f.name]) for f in objects.fields])

    # As in decode_object, one-item arrays let all fields share one parse.
    found = F.exists(F.array(F.from_json(text, flat, _STRICT)), lambda raw: _lost(flat, decoded, raw))
    if objects.fields:
        found = found | F.exists(F.array(F.from_json(text, _retyped(objects, T.StringType()), _STRICT)), inside)
    return F.coalesce(found, F.lit(False))


def _lost(schema: T.StructType, decoded: Column, raw: Column) -> Column:
    out = F.lit(False)
    for f in schema.fields:
        out = out | (raw[f.name].isNotNull() & decoded[f.name].isNull())
    return out
