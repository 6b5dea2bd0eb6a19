import numpy as np
import pytest

from runledger.llm import queries
from runledger.llm.importance import filter_resampled, resample
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    assert_columns_intact,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_column,
)


def test_drops_unlabelled_low_quality_documents_and_keeps_clean_ones(spark):
    texts = {n: random_text(n, 80, "abc") for n in range(200)}
    texts |= {
        1000 + n: random_text(n, 80, "abc").replace(" ", "$$$ ") for n in range(10)
    }
    texts |= {2000 + n: f"{random_text(n, 1)} " * 80 for n in range(10)}
    docs = make_documents_df(spark, texts)
    filtered = filter_resampled(docs, docs.where("doc_id < 80"))
    assert set(collect_by_doc_id(filtered)) == set(range(200))
    assert_columns_intact(filtered, docs)


def test_samples_documents_in_proportion_to_weights(spark):
    docs = make_documents_df(spark, {n: "ab"[n % 2] for n in range(20_000)})
    target = make_documents_df(spark, {n: "aaab"[n % 4] for n in range(20_000)})
    sampled = collect_by_doc_id(
        resample(docs, target, k=1000).where("kept"), "log_weight"
    )
    assert len(sampled) == 1000
    assert np.exp(max(sampled.values()) - min(sampled.values())) == pytest.approx(
        3, rel=0.02
    )
    assert np.mean([doc_id % 2 == 0 for doc_id in sampled]) == pytest.approx(
        0.75, abs=0.05
    )
    assert (
        collect_by_doc_id(
            resample(docs.repartition(3), target, k=1000).where("kept"), "log_weight"
        )
        == sampled
    )


def test_empty_target_keeps_all_documents_including_edge_cases(spark):
    docs = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a"),
            (3, "a"),
            (3, "b"),
            (None, "c"),
            (4, random_text(1, 300_000)),
        ],
    )
    result = resample(docs, docs.limit(0))
    assert collect_multiset(result, "doc_id", "kept", "log_weight") == {
        (doc_id, True, 0): 1 for doc_id in (1, 2, 3, 4)
    }


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = read_sample_column(sample_dir, "labels", "quality")
    target = docs.where(
        docs.doc_id.isin(
            [doc_id for doc_id, is_good in labels.items() if is_good and doc_id % 3]
        )
    )
    for result in (
        resample(docs, target),
        queries.resampled_documents(spark, sample_dir),
    ):
        is_kept = collect_by_doc_id(result, "kept")
        assert (
            np.mean(
                [
                    is_kept[doc_id]
                    for doc_id, is_good in labels.items()
                    if is_good and not doc_id % 3
                ]
            )
            > 0.97
        )
        assert (
            np.mean(
                [is_kept[doc_id] for doc_id, is_good in labels.items() if not is_good]
            )
            < 0.1
        )
