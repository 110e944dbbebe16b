"""Parsing of hand-typed text fields: integers, money and mixed date formats.

Every parser is a built-in Spark expression (``try_*`` functions), so a value
that cannot be read becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Date formats accepted in uploaded files, tried in this order.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyyMMdd")

# A number with an optional sign and at most two decimals, '.' or ',' as mark.
_MONEY_PATTERN = r"^[+-]?[0-9]+([.,][0-9]{1,2})?$"
_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim spaces; an empty result becomes null."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def parse_long(c) -> Column:
    """Trimmed base-10 integer text as bigint, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER_PATTERN), t.try_cast(T.LongType()))


def parse_money(c, dtype: T.DecimalType = T.DecimalType(12, 2)) -> Column:
    """Trimmed text with '.' or ',' as decimal mark and at most two decimals."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_MONEY_PATTERN), F.regexp_replace(t, ",", ".").try_cast(dtype))


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """Trimmed text in the first fitting format, else null."""
    t = F.trim(_col(c))
    # try_to_date accepts a pattern that does not fill the whole string only when
    # the text matches it exactly, so each format is guarded by a shape check.
    shapes = {
        "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
        "dd/MM/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
        "yyyyMMdd": r"^[0-9]{8}$",
    }
    attempts = []
    for fmt in formats:
        parsed = F.try_to_timestamp(t, F.lit(fmt)).cast("date")
        shape = shapes.get(fmt)
        attempts.append(F.when(t.rlike(shape), parsed) if shape else parsed)
    return F.coalesce(*attempts)


def coerce_types(df, schema: T.StructType):
    """Convert each column named in ``schema`` to its type: text is trimmed
    first, and a value that cannot be converted becomes null. Columns not in
    ``schema`` are kept unchanged."""
    targets = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in df.columns:
        if c not in targets:
            out.append(F.col(c))
            continue
        source = df.schema[c].dataType
        value = F.trim(F.col(c)) if isinstance(source, T.StringType) else F.col(c)
        if isinstance(targets[c], T.DateType) and isinstance(source, T.StringType):
            out.append(parse_date(c).alias(c))
        else:
            out.append(value.try_cast(targets[c]).alias(c))
    return df.select(*out)
