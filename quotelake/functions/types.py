"""Column types that hold the values of several others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type for the values of both; text where nothing else fits."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return widened(a, b)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType))
    if type(a) in _WHOLE and type(b) in _WHOLE:
        return max(a, b, key=lambda t: _WHOLE.index(type(t)))
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    return T.StringType()


def widened(a: T.StructType, b: T.StructType) -> T.StructType:
    """All fields of both, each in a type for the values of both."""
    other = {f.name: f.dataType for f in b.fields}
    fields = [T.StructField(f.name, common_type(f.dataType, other.pop(f.name, f.dataType))) for f in a.fields]
    return T.StructType(fields + [T.StructField(name, kind) for name, kind in other.items()])


def with_leaves(kind: T.DataType, change: Callable[[T.DataType], T.DataType]) -> T.DataType:
    """``kind`` with every type inside it that isn't nested changed.  A struct
    without fields counts as void."""
    if isinstance(kind, T.StructType) and kind.fields:
        return T.StructType([T.StructField(f.name, with_leaves(f.dataType, change)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(with_leaves(kind.elementType, change))
    return change(T.NullType() if isinstance(kind, T.StructType) else kind)


def storable(kind: T.DataType) -> T.DataType:
    """A type that files can hold in place of void, which they can't."""
    return T.BooleanType() if isinstance(kind, T.NullType) else kind


def readable(kind: T.DataType) -> T.DataType:
    """Text in place of void, for columns that never had a value."""
    return T.StringType() if isinstance(kind, T.NullType) else kind


def as_type(value: Column, held: T.DataType, wanted: T.DataType) -> Column:
    """A value in a wider type; nested ones as text are JSON."""
    if held == wanted:
        return value
    if isinstance(held, T.NullType):
        return F.lit(None).cast(wanted)
    if isinstance(held, T.StructType) and isinstance(wanted, T.StructType):
        return F.when(value.isNotNull(), F.struct(*with_types(held, wanted, value)))
    if isinstance(held, T.ArrayType) and isinstance(wanted, T.ArrayType):
        return F.transform(value, lambda x: as_type(x, held.elementType, wanted.elementType))
    if isinstance(held, (T.StructType, T.ArrayType)):
        return F.to_json(value)
    return value.cast(wanted)


def with_types(held: T.StructType, wanted: T.StructType, parent: Column | None = None) -> list[Column]:
    """The fields of ``wanted`` from rows (or a struct ``parent``) of type ``held``; null where missing."""
    types = {f.name: f.dataType for f in held.fields}
    out = []
    for field in wanted.fields:
        if field.name in types:
            value = F.col(f"`{field.name}`") if parent is None else parent.getField(field.name)
            out.append(as_type(value, types[field.name], field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return out
