"""Two-sample t-tests as column arithmetic over per-arm summaries.

Each arm is summarised by its size ``n``, mean ``m`` and sum of squared deviations ``ss``
(``var_pop * n``), all of which Spark aggregates in one pass with partial aggregation.
The two-sided p-value is the regularised incomplete beta function
``I(df / (df + t^2); df / 2, 1 / 2)``, evaluated on the JVM by Apache Commons Math, which
ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def _t_from(diff: Column, se: Column) -> Column:
    """t = diff / se; an exact zero standard error gives +-infinity, or NULL for equal means."""
    return (F.when(se > 0, diff / se)
            .when(se.isNull(), F.lit(None).cast("double"))
            .when(diff > 0, F.lit(float("inf")))
            .when(diff < 0, F.lit(float("-inf"))))


def two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t distribution with ``df`` degrees of freedom."""
    x = F.when(F.isnan(t) | t.isNull() | df.isNull(), F.lit(None).cast("double")) \
        .when(F.abs(t) == F.lit(float("inf")), F.lit(0.0)) \
        .otherwise(df / (df + t * t))
    p = F.try_reflect(F.lit(_BETA_CLASS), F.lit("regularizedBeta"),
                      x.cast("double"), (df / 2.0).cast("double"), F.lit(0.5))
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(x == 0.0, F.lit(0.0)) \
        .otherwise(p.cast("double"))


def student(na: Column, ma: Column, ssa: Column, nb: Column, mb: Column, ssb: Column):
    """Pooled-variance t statistic, degrees of freedom and p-value (A minus B).

    Undefined (NULL) when an arm is empty or ``df < 1``.
    """
    df = (na + nb - 2).cast("double")
    valid = (na > 0) & (nb > 0) & (df >= 1)
    pooled = (ssa + ssb) / df
    se = F.sqrt(pooled * (F.lit(1.0) / na + F.lit(1.0) / nb))
    t = F.when(valid, _t_from(ma - mb, se))
    dfv = F.when(valid, df)
    return t, dfv, two_sided_p(t, dfv)


def welch(na: Column, ma: Column, ssa: Column, nb: Column, mb: Column, ssb: Column):
    """Welch's unequal-variance t statistic, Welch-Satterthwaite df and p-value (A minus B).

    Undefined (NULL) when an arm has fewer than two rows.
    """
    valid = (na >= 2) & (nb >= 2)
    ua = ssa / (na - 1) / na
    ub = ssb / (nb - 1) / nb
    se2 = ua + ub
    df = F.when(se2 > 0, se2 * se2 / (ua * ua / (na - 1) + ub * ub / (nb - 1)))
    t = F.when(valid, _t_from(ma - mb, F.sqrt(se2)))
    dfv = F.when(valid, df)
    p = F.when(valid & (F.abs(t) == F.lit(float("inf"))), F.lit(0.0)) \
        .otherwise(two_sided_p(t, dfv))
    return t, dfv, p
