"""Churn predictions and risk bands from probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numeric import round_half_even

# Decision cut, and upper bounds of the low and medium bands (inclusive).
DECISION_CUT = 0.5
LOW_RISK_MAX = 0.30
MEDIUM_RISK_MAX = 0.60

# Risk band labels in band order (band_order 1, 2, 3).
RISK_BANDS = ["Low Risk", "Medium Risk", "High Risk"]


def churn_prediction(prob: Column, cut: float = DECISION_CUT) -> Column:
    """1 when the probability reaches the cut, else 0 (null stays null)."""
    return (prob >= F.lit(cut)).cast("int")


def risk_label(prob: Column, low_max: float = LOW_RISK_MAX, medium_max: float = MEDIUM_RISK_MAX) -> Column:
    """Band of the probability rounded half to even at 4 decimals; bounds are inclusive."""
    p4 = round_half_even(prob, 4)
    return (
        F.when(p4 <= F.lit(low_max), F.lit(RISK_BANDS[0]))
        .when(p4 <= F.lit(medium_max), F.lit(RISK_BANDS[1]))
        .when(p4.isNotNull(), F.lit(RISK_BANDS[2]))
    )
