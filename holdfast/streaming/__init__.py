"""Structured Streaming jobs that update published tables as Parquet files arrive.

No job uses a watermark: logs can arrive weeks late or with incorrect dates, and duplicates must
be detected however late they arrive. Results therefore do not depend on arrival order,
micro-batch boundaries or restarts. Each job stores its checkpoint under ``target`` and resumes
from it on restart.
"""
