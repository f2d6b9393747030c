"""Samples for manual review."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.sampling import in_sample
from holdfast.plans.staging import clean_tickets
from holdfast.sources.inputs import read_source
from holdfast.sources.schemas import TICKETS
from holdfast.sources.scratch import scratch_copy


def ticket_review_sample(
    spark: SparkSession, source: str, one_in: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible, uniform sample of cleaned tickets.

    The sample holds exactly one in ``one_in`` tickets, with a minimum of one. Ids are sampled
    first, so only the sampled tickets have to be cleaned.
    """
    raw = read_source(spark, source, TICKETS)
    with scratch_copy(raw.select("id_chamado").distinct()) as ids:
        is_sampled = in_sample(ids, "id_chamado", max(1, ids.count() // one_in), seed)
    return clean_tickets(raw.where(is_sampled))
