"""Threshold statuses, all with strict comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_status(pct, critical: float = 60.0, warning: float = 20.0) -> Column:
    p = _col(pct)
    return F.when(p > critical, "critical").when(p > warning, "warning").otherwise("ok")


def prediction_status(pct_positive, pct_negative, alert: float = 90.0, warning: float = 70.0,
                      symmetric: bool = False) -> Column:
    """Alert if either share is above ``alert``; warning if the positive share is above
    ``warning`` (either share with ``symmetric``)."""
    pos, neg = _col(pct_positive), _col(pct_negative)
    lopsided = (pos > warning) | (neg > warning) if symmetric else pos > warning
    return F.when((pos > alert) | (neg > alert), "alert").when(lopsided, "warning").otherwise("ok")


def length_status(pct, alert: float = 20.0) -> Column:
    return F.when(_col(pct) > alert, "alert").otherwise("ok")


def vocabulary_status(pct, alert: float = 50.0, warning: float = 35.0) -> Column:
    p = _col(pct)
    return F.when(p > alert, "alert").when(p > warning, "warning").otherwise("ok")


def confidence_status(mean, alert: float = 0.70, warning: float = 0.80) -> Column:
    m = _col(mean)
    return F.when(m < alert, "alert").when(m < warning, "warning").otherwise("ok")
