"""General column helpers shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def format_currency(amount: str | Column) -> Column:
    """Render ``$#,##0.00``; negative amounts get '-' before '$'."""
    a = col(amount)
    body = F.format_number(F.abs(a).cast("decimal(38,2)"), 2)
    return F.when(a.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(a < 0, F.lit("-$")).otherwise(F.lit("$")), body))


def model_quality(auc: str | Column) -> Column:
    """Band an AUC with strict '>': .9 good, .8 fair, .7 decent, .6 not great, else poor."""
    a = col(auc)
    return (F.when(a > 0.9, "good").when(a > 0.8, "fair").when(a > 0.7, "decent")
            .when(a > 0.6, "not great").otherwise("poor"))
