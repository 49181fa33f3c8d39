"""Parsing JSON text with a declared type, accepting only values of that type.

Spark's own reader turns a number into text where text is declared, and tells ``ID`` from ``id``.
Here strings, dates and timestamps are read as VARIANT first, so their JSON type is known, and field
names are spelled as declared before parsing.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FROM_TEXT = (T.StringType, T.DateType, T.TimestampType)


def _relaxed(dtype: T.DataType) -> T.DataType:
    """``dtype`` with VARIANT in place of every type that JSON writes as a string."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _relaxed(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_relaxed(dtype.elementType))
    return T.VariantType() if isinstance(dtype, _FROM_TEXT) else dtype


def _misfit(value: Column, dtype: T.DataType) -> Column | None:
    """Whether a parsed value holds something else than ``dtype``; None where parsing itself has checked it."""
    if isinstance(dtype, T.StructType):
        parts = [m for m in (_misfit(value[f.name], f.dataType) for f in dtype.fields) if m is not None]
        return F.greatest(*parts, F.lit(False)) if parts else None
    if isinstance(dtype, T.ArrayType):
        if _misfit(value, dtype.elementType) is None:
            return None
        return F.coalesce(F.exists(value, lambda item: _misfit(item, dtype.elementType)), F.lit(False))
    if not isinstance(dtype, _FROM_TEXT):
        return None
    wrong = ~F.schema_of_variant(value).isin("STRING", "VOID")
    if not isinstance(dtype, T.StringType):
        text = F.try_variant_get(value, "$", "string")
        wrong = wrong | (text.isNotNull() & text.try_cast(dtype).isNull())
    return F.coalesce(wrong, F.lit(False))


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda item: _typed(item, dtype.elementType))
    return F.try_variant_get(value, "$", "string").try_cast(dtype) if isinstance(dtype, _FROM_TEXT) else value


def _names(dtype: T.DataType) -> set[str]:
    if isinstance(dtype, T.ArrayType):
        return _names(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return {f.name for f in dtype.fields}.union(*[_names(f.dataType) for f in dtype.fields])
    return set()


def declared_names(text: Column, dtype: T.DataType) -> Column:
    """JSON text with its field names spelled as in ``dtype``, whatever their case.

    A quoted name before a colon, behind a bracket, comma or space, is always a field name: quotes
    inside JSON strings carry a backslash. Text whose names already match is only searched once.
    """
    names = sorted(_names(dtype))
    if len({n.lower() for n in names}) < len(names):
        raise ValueError("declared field names differ only in case")
    quoted = "|".join(re.escape(n) for n in names)
    fixed = text
    for name in names:
        fixed = F.regexp_replace(fixed, rf'(?<=[{{,\s])"(?i:{re.escape(name)})"(?=\s*:)', f'"{name}"')
    return F.when(text.rlike(rf'(?<=[{{,\s])"(?!(?:{quoted})")(?i:{quoted})"\s*:'), fixed).otherwise(text)


def is_one_value(text: Column) -> Column:
    """Whether ``text`` is a single JSON value with nothing behind it, where Spark's parsers stop at its end.

    Behind a first value, only a comma or the end of the text fits into an array and an object alike,
    and behind a comma, only a value fits the array and only a name the object.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return listed & F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()


@dataclass
class StrictJson:
    """``value`` of the declared type, and whether the text ``fits`` it; only fitting values count."""
    dtype: T.StructType | T.ArrayType

    _BROKEN = "_broken"

    def parse(self, text: Column) -> Column:
        """The raw form of ``text``, to be kept in a column before :meth:`fits` and :meth:`value` read it."""
        raw, text = _relaxed(self.dtype), declared_names(text, self.dtype)
        if isinstance(raw, T.StructType):
            raw = T.StructType([*raw.fields, T.StructField(self._BROKEN, T.StringType())])
            return F.when(text.rlike(r"^\s*\{") & is_one_value(text), F.from_json(text, raw, {"columnNameOfCorruptRecord": self._BROKEN}))
        return F.when(text.rlike(r"^\s*\[") & is_one_value(text), F.from_json(text, raw))

    def fits(self, raw: Column) -> Column:
        ok = raw.isNotNull()
        if isinstance(self.dtype, T.StructType):
            ok = ok & raw[self._BROKEN].isNull()
        wrong = _misfit(raw, self.dtype)
        return ok if wrong is None else ok & ~wrong

    def value(self, raw: Column) -> Column:
        return _typed(raw, self.dtype)
