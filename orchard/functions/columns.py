"""Column expressions shared by the pipelines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: ColumnOrName) -> Column:
    """True for null, ``''`` or the text ``'null'``; exact, untrimmed and
    case-sensitive, so a value of spaces is present."""
    x = col(c)
    return x.isNull() | x.cast("string").isin("", "null")


def is_present(c: ColumnOrName) -> Column:
    """Negation of :func:`is_missing`, never null."""
    return ~is_missing(c)


def case_when(branches: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """First true branch wins; null when none is true and no default."""
    if not branches:
        raise ValueError("case_when needs at least one branch")
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def remap_values(c: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Recode the listed values and keep every other value as it is.

    Meant for short code lists; a long mapping belongs in a lookup table
    joined to the data."""
    x = col(c)
    if not mapping:
        return x
    return case_when([(x == F.lit(k), F.lit(v)) for k, v in mapping.items()], default=x)


def cast_lenient(c: ColumnOrName, data_type: str) -> Column:
    """Cast, turning values that do not fit the type into null."""
    return col(c).try_cast(data_type)


def nonzero_any(cols: Iterable[ColumnOrName]) -> Column:
    """True when at least one column is non-null and not 0."""
    parts = [F.coalesce(col(c) != F.lit(0), F.lit(False)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (a null condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def decimal_text(c: ColumnOrName) -> Column:
    """Decimal text of an integer column, for comparing with text keys."""
    return col(c).cast("string")
