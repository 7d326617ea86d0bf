"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL: Spark orders NaN above every number, so ``NaN > 0.5`` is true."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nan_free(df, schema: StructType | None = None):
    """Replace NaN by NULL in every floating-point column of ``df``."""
    schema = schema or df.schema
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def recode(c: Column, codes: dict[str, float], default: float) -> Column:
    """Exact-text lookup with a default for any other value, null included."""
    expr = None
    for text, code in codes.items():
        cond = c == F.lit(text)
        expr = F.when(cond, F.lit(float(code))) if expr is None else expr.when(cond, F.lit(float(code)))
    if expr is None:
        return F.lit(float(default))
    return expr.otherwise(F.lit(float(default)))


def flag_to_int(c: Column) -> Column:
    """Boolean (or 0/1 int) to int, null counted as 0."""
    return F.coalesce(c.cast("int"), F.lit(0))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with NULL for a zero divisor (ANSI division would raise)."""
    return F.try_divide(num, den)


def zero_if_null_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with 0 where the divisor is 0, as metric definitions require."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
