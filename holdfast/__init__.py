"""Spark jobs for account health and churn analytics in subscription businesses.

Data flows from ``ingest`` (landing records to raw tables) through ``plans`` (staging and the
customer KPI mart) to ``analysis``, ``ml`` and ``scoring``. ``audit`` measures raw data quality,
and ``streaming`` incrementally updates the same tables from incoming files.
"""

from datetime import date

__version__ = "0.2.0"

# End of the reporting year. Each job takes an as-of date so that reruns are reproducible, and
# defaults to this one. Only the two daily publishing jobs default to the current date.
DEFAULT_AS_OF = date(2024, 1, 31)
