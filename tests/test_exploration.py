"""End-to-end test for the exploratory data analysis (EDA) report."""

from holdfast.analysis.exploration import churn_eda_report
from holdfast.sources.tables import Table
from tests.comparing import assert_matches_sql


def test_medians_and_box_plots_share_a_single_sort(spark, awkward, target, monkeypatch):
    dataframe_cls, calls = type(spark.range(0)), []
    original_repartition = dataframe_cls.repartitionByRange

    def repartition_spy(df, *args):
        calls.append(args)
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", repartition_spy)
    churn_eda_report(spark, awkward, target)
    assert len(calls) == 1
    for name in ("numeric_profile", "feature_box_stats"):
        assert_matches_sql(
            Table(spark, f"{target}/reports", name).read(), awkward, name
        )
