import random
from collections import Counter, defaultdict

import pytest

from runledger.llm import queries
from runledger.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mixture,
    cyclic_weights,
)
from tests.helpers import collect_multiset
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_intact,
    collect_by_doc_id,
    make_documents_df,
    read_sample_column,
)


def assert_matches_weights(plan: dict, texts: dict, sources: dict) -> None:
    rows_by_source = defaultdict(list)
    for doc_id, text in texts.items():
        assert plan[doc_id].size == len(brute_force.split_words(text))
        rows_by_source[sources[doc_id]].append(plan[doc_id])
    groups = [
        rows_by_source[source]
        for source in sorted(
            rows_by_source, key=lambda source: (source is None, source)
        )
    ]
    sizes = [sum(row.size for row in rows) for rows in groups]
    targets = brute_force.compute_capped_targets(sizes, [5, 2, 1] * len(sizes), 3)
    for rows, size, target in zip(groups, sizes, targets):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            abs(row.copies - target / (size or 1)) < 1 and row.copies <= 3
            for row in rows
        )
        assert abs(sum(row.copies * row.size for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_skewed_and_edge_case_sources_reach_capped_targets(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 900
        + ["Z"] * 5
        + ["a"] * 60
        + ["￿"] * 30
        + ["😀"] * 200
        + [None] * 40
        + [""] * 2
    )
    rows = [
        (n, "w " * rng.randint(0, 50), "en", source) for n, source in enumerate(sources)
    ]
    rows += [(-1, None, None, "mute"), (-2, "", None, "mute"), (-3, None, None, "a")]
    docs = make_documents_df(spark, rows)
    plan = collect_by_doc_id(plan_mixture(docs, cyclic_weights([5, 2, 1])))
    assert_matches_weights(
        plan, {row[0]: row[1] for row in rows}, {row[0]: row[3] for row in rows}
    )
    assert (
        collect_by_doc_id(plan_mixture(docs.repartition(7), cyclic_weights([5, 2, 1])))
        == plan
    )
    assert (
        collect_by_doc_id(plan_mixture(docs, cyclic_weights([5, 2, 1]), seed=1)) != plan
    )


def test_sample_corpus_mixture_matches_weights(spark, sample_dir):
    plan = collect_by_doc_id(queries.source_mixture(spark, sample_dir))
    assert_matches_weights(
        plan,
        *(
            read_sample_column(sample_dir, "documents", name)
            for name in ("text", "source")
        ),
    )
    assert all(row.taken == row.copies * row.size for row in plan.values())


def test_upsampling_replicates_entire_rows(spark):
    long_text = "w " * 200_000
    rows = [(n, long_text, "en", "rare" if n < 2 else "common") for n in range(8)]
    docs = make_documents_df(spark, [*rows, rows[0], (None, long_text, "en", "rare")])
    mixed = mix_sources(docs, named_weights({"rare": 1}, others=1))
    assert collect_multiset(mixed, "source") == {("rare",): 4, ("common",): 4}
    assert Counter(collect_multiset(mixed, "doc_id").values()) == {2: 2, 1: 4}
    assert_columns_intact(mixed, docs)
    assert collect_multiset(
        mix_sources(docs, named_weights({"rare": 1})), "doc_id"
    ) == {(0,): 3, (1,): 3}
