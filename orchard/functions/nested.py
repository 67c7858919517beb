"""Lenient conversion of values to nested types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

_TEXT = StringType()


def _opened(value: Column, have: DataType, want: DataType) -> tuple[Column, DataType]:
    """A text that holds JSON, opened by one level: its parts are texts again. A
    text that isn't of the wanted kind gives null."""
    if not isinstance(have, StringType):
        return value, have
    if isinstance(want, StructType):
        bad = "_unreadable"
        kind = StructType([StructField(f.name, _TEXT) for f in want.fields])
        parsed = F.from_json(value, StructType([*kind.fields, StructField(bad, _TEXT)]), {"columnNameOfCorruptRecord": bad})
        parts = F.transform(F.array(parsed), lambda p: F.when(p[bad].isNull(), F.struct(*[p[f.name].alias(f.name) for f in kind.fields])))[0]
        return F.when(value.startswith("{") | value.rlike(r"^\s+\{"), parts), kind
    kind = ArrayType(_TEXT) if isinstance(want, ArrayType) else MapType(_TEXT, _TEXT)
    return F.from_json(value, kind), kind


def fit(value: Column, have: DataType, want: DataType) -> Column:
    """``value`` of type ``have`` as type ``want``. Whatever doesn't fit becomes
    null by itself: the fields, entries and order around it stay. Structs are
    matched by field name. Texts may hold JSON at any depth, even a text within a
    text."""
    if have == want:
        return value
    if isinstance(want, (StructType, ArrayType, MapType)):
        value, have = _opened(value, have, want)
    if isinstance(want, StructType) and isinstance(have, StructType):
        known = {f.name: f.dataType for f in have.fields}
        field = lambda v, f: fit(v[f.name], known[f.name], f.dataType) if f.name in known else F.lit(None).cast(f.dataType)
        return F.transform(F.array(value), lambda v: F.when(v.isNotNull(), F.struct(*[field(v, f).alias(f.name) for f in want.fields])))[0]
    if isinstance(want, ArrayType) and isinstance(have, ArrayType):
        return F.transform(value, lambda v: fit(v, have.elementType, want.elementType))
    if isinstance(want, MapType) and isinstance(have, MapType):
        return F.transform_values(value, lambda _, v: fit(v, have.valueType, want.valueType))
    nested = isinstance(want, (StructType, ArrayType, MapType)) or isinstance(have, (StructType, ArrayType, MapType)) and not isinstance(want, StringType)
    return F.lit(None).cast(want) if nested else value.try_cast(want)
