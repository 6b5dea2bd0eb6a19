"""Operators give the same rows when Spark has to compute part of each shuffle again, as after a lost executor."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from runledger.llm import queries
from tests.helpers import collect_multiset


def run_with_shuffle_output_loss(spark, action):
    """Return the result of `action`, and how many shuffles lost their first task's output once complete."""
    environment = spark.sparkContext._jsc.sc().env()
    tracker = environment.mapOutputTracker()
    holder = environment.blockManager().shuffleServerId()

    def shuffles() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    earlier, damaged = shuffles(), set()
    with ThreadPoolExecutor() as pool:
        running = pool.submit(action)
        while wait([running], timeout=0.005).not_done:
            for shuffle in shuffles() - earlier - damaged:
                missing = tracker.findMissingPartitions(shuffle)
                status = tracker.shuffleStatuses().get(shuffle)
                if (
                    status.isDefined()
                    and missing.isDefined()
                    and missing.get().isEmpty()
                ):
                    status.get().removeMapOutput(0, holder)
                    tracker.incrementEpoch()
                    damaged.add(shuffle)
    return running.result(), len(damaged)


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_documents,
        queries.repeated_passages,
        queries.source_mixture,
        queries.packed_pieces,
    ],
    ids=lambda query: query.__name__,
)
def test_rows_are_the_same_after_shuffle_outputs_are_lost(spark, samples, query):
    def rows():
        return collect_multiset(query(spark, str(samples / "sf0.001")))

    recovered, losses = run_with_shuffle_output_loss(spark, rows)
    assert losses and recovered == rows()
