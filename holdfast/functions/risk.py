"""Mapping of churn probabilities to risk bands and recommended actions for account managers."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class RiskBand(NamedTuple):
    name: str
    starts_at: float
    action: str


# The risk bands, highest first: name, minimum probability (inclusive) and recommended action.
RISK_BANDS = (
    RiskBand("high", 0.5, "engage_now"),
    RiskBand("medium", 0.3, "monitor_and_check_in"),
    RiskBand("low", 0.0, "maintain_and_upsell"),
)
BAND_NAMES = tuple(band.name for band in RISK_BANDS)


def _value_for_band(probability: Column, values: list) -> Column:
    band_values = zip(RISK_BANDS, values, strict=True)
    return F.coalesce(
        *(F.when(probability >= band.starts_at, value) for band, value in band_values)
    )


def risk_band(probability: Column) -> Column:
    """Return ``high``, ``medium`` or ``low``; null for a null probability."""
    return _value_for_band(probability, list(BAND_NAMES))


def risk_level(probability: Column) -> Column:
    """Return the lower bound of the probability's band, for ordering bands by risk."""
    return _value_for_band(probability, [band.starts_at for band in RISK_BANDS])


def recommended_action(probability: Column) -> Column:
    """Return the recommended action for the probability's band."""
    return _value_for_band(probability, [band.action for band in RISK_BANDS])


def percent_label(probability: Column) -> Column:
    """Format the probability like ``31.7%``, using a decimal point regardless of locale."""
    return F.concat((probability * 100).cast("decimal(4,1)").cast("string"), F.lit("%"))


def risk_columns(probability: Column) -> dict[str, Column]:
    """Return the label, band and action columns for a probability, for use with ``withColumns``."""
    return {
        "churn_pct": percent_label(probability),
        "risk_band": risk_band(probability),
        "recommended_action": recommended_action(probability),
    }
