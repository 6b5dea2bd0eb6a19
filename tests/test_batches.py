from collections import Counter

import pytest

from runledger.functions.numbers import MAX_BIGINT
from runledger.operators import seeds
from runledger.sources.tables import SCHEMAS
from tests.helpers import collect_multiset
from tests.rows import make_launch, make_typed_launches_df

HUGE = 2**62


def test_merges_seed_ranges_without_enumerating_seeds(spark):
    trillion = 10**12
    spans = [
        (1, 5),
        (6, 4),
        (11, trillion),
        (20, trillion),
        (MAX_BIGINT - 1, MAX_BIGINT),
    ]
    launches = [
        make_launch(index, starting_seed=str(first_seed), batches=str(length))
        for index, (first_seed, length) in enumerate(spans)
    ]
    assert collect_multiset(
        seeds.merge_seed_spans(make_typed_launches_df(spark, *launches)).drop(
            "scenario"
        )
    ) == Counter(
        [
            (1, 9, 2, 0),
            (11, trillion + 19, 2, trillion - 9),
            (MAX_BIGINT - 1, MAX_BIGINT, 1, 0),
        ]
    )
