"""Value-type conversion of feature columns and request keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelake.model import VALUE_TYPES, DefinitionError


def nan_to_null(c: Column) -> Column:
    """Scalar NaN becomes null; other values stay."""
    return F.when(~F.isnan(c), c)


def conform_column(c: Column, dtype: T.DataType, value_type: str) -> Column:
    """Convert one column to a declared value type.

    Numbers convert with ``try_cast`` (an out-of-range value gives null instead of failing the
    job); NaN becomes null for FLOAT and DOUBLE scalars and inside FLOAT and DOUBLE lists;
    UNIX_TIMESTAMP takes whole seconds of a timestamp.
    """
    target = VALUE_TYPES[value_type]
    if value_type == "UNIX_TIMESTAMP" and isinstance(dtype, T.TimestampType):
        return F.unix_seconds(c)
    out = c if dtype == target else c.try_cast(target)
    if value_type in ("FLOAT", "DOUBLE"):
        out = nan_to_null(out)
    elif value_type in ("FLOAT_LIST", "DOUBLE_LIST"):
        out = F.transform(out, lambda x: F.when(~F.isnan(x), x))
    return out


def conform_types(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Cast the declared columns to their value types, keeping every other column as it is."""
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise DefinitionError(f"declared column(s) {missing} not in the table")
    bad = [t for t in declared.values() if t not in VALUE_TYPES]
    if bad:
        raise DefinitionError(f"unknown value type(s) {bad}")
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(
        *[
            conform_column(F.col(c), types[c], declared[c]).alias(c) if c in declared else F.col(c)
            for c in df.columns
        ]
    )


def parse_integer_key(text: Column, target: T.DataType = T.LongType()) -> Column:
    """Read key text as a base-10 integer of the declared type.

    Surrounding white space is removed and leading zeros are allowed; signs, inner white
    space, letters, overflow or null give null.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(r"^[0-9]+$"), stripped.try_cast(target))


def cast_key(c: Column, dtype: T.DataType, target: T.DataType) -> Column:
    """Bring a request key to the view's key type (text keys are parsed strictly)."""
    if dtype == target:
        return c
    if isinstance(dtype, T.StringType) and isinstance(target, (T.LongType, T.IntegerType, T.ShortType)):
        return parse_integer_key(c, target)
    return c.try_cast(target)
