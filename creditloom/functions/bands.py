"""The lender's grades, tiers and bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from creditloom.functions.numbers import ColumnOrName, as_column

GRADES = ("A", "B", "C", "D", "E", "F", "G")
GRADE_BUCKETS = ("Grade_AB", "Grade_CD", "Grade_EG")
REGIONS = ("Midwest", "Northeast", "South", "West")

# Recommended underwriting action for each risk tier.
ACTIONS = {
    "Low": "approve on standard terms",
    "Medium": "approve and monitor",
    "High": "refer for manual review",
    "Very High": "decline, or ask for security",
}


def assign_band(
    value: ColumnOrName,
    lowest_label: str,
    thresholds: Mapping[float, str],
    tolerance: float = 0,
) -> Column:
    """Return the label of the highest threshold met, or ``lowest_label``. Nulls are preserved.

    A value within ``tolerance`` below a threshold counts as meeting it, so floating-point error
    cannot push a score on a boundary into the band below.
    """
    value = as_column(value)
    label = when(value.isNull(), None)
    for threshold in sorted(thresholds, reverse=True):
        label = label.when(value >= threshold - tolerance, thresholds[threshold])
    return label.otherwise(lowest_label)


def risk_tier(probability: ColumnOrName, tolerance: float = 0) -> Column:
    return assign_band(
        probability, "Low", {0.25: "Medium", 0.50: "High", 0.75: "Very High"}, tolerance
    )


def recommended_action(tier: ColumnOrName) -> Column:
    return coalesce(
        *(when(as_column(tier) == name, text) for name, text in ACTIONS.items())
    )


def income_band(annual_income: ColumnOrName) -> Column:
    thresholds = {
        40_000: "Mid (40-75K)",
        75_000: "Upper-Mid (75-120K)",
        120_000: "High (120K+)",
    }
    return assign_band(annual_income, "Low (<40K)", thresholds)


def grade_bucket(grade: ColumnOrName) -> Column:
    """Map a grade to its bucket. Unknown grades default to the riskiest bucket."""
    grade = as_column(grade)
    prime, middle, riskiest = GRADE_BUCKETS
    return (
        when(grade.isin("A", "B"), prime)
        .when(grade.isin("C", "D"), middle)
        .otherwise(riskiest)
    )
