"""Code-to-label lookups and report finishing touches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def recode(code: Column | str, labels: Mapping[int, str]) -> Column:
    """Label of a code; unknown codes become their decimal digits and NULL stays NULL."""
    col = F.col(code) if isinstance(code, str) else code
    lookup = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, col), col.cast("string"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the divisor is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace NULL by 0 in every numeric column and by '0' in every text column."""
    cols = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(F.coalesce(col, F.lit("0")).alias(field.name))
        elif isinstance(field.dataType, T.NumericType):
            cols.append(F.coalesce(col, F.lit(0).cast(field.dataType)).alias(field.name))
        else:
            cols.append(col)
    return df.select(*cols)
