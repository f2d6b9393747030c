"""Tests for the inactivity forecast's time-based split and class validation."""

from datetime import date

import pytest

from holdfast import DEFAULT_AS_OF
from holdfast.ml.features import MissingClassError
from holdfast.ml.inactivity import inactivity_forecast, split_months
from holdfast.ml.model import Boosting
from holdfast.sources.tables import Table

FEW_TREES = Boosting(trees=4, learning_rate=0.3, min_leaf_rows=5)


def test_split_excludes_month_with_incomplete_label_window():
    assert [*split_months(DEFAULT_AS_OF, 4, 2).values()] == [
        "train",
        "test",
        "test",
        "forecast",
    ]
    assert split_months(date(2024, 2, 29), 4, 1) == {
        date(2023, 11, 30): "train",
        date(2023, 12, 31): "test",
        date(2024, 2, 29): "forecast",
    }


def test_forecast_raises_on_missing_class(spark, empty):
    with pytest.raises(MissingClassError, match="fell silent"):
        inactivity_forecast(spark, empty)
