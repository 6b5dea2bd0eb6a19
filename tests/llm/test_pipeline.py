import inspect
from collections import Counter

import pytest

import corpus_pipeline
from runledger.llm import queries
from runledger.llm.corpus import SCHEMAS
from tests.helpers import collect_multiset, make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_intact,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_column,
)

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and name[0] != "_"
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, []).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    tables = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in tables
    )
    filtered, deduped, stripped = (
        collect_by_doc_id(table, "text") for table in tables[:3]
    )

    labels = read_sample_column(sample_dir, "labels", "quality")
    assert sum(
        (doc_id in filtered) == label for doc_id, label in labels.items()
    ) > 0.97 * len(labels)

    component_ids = brute_force.components(
        filtered, brute_force.find_jaccard_pairs(filtered, 5, 80)
    )
    assert (
        deduped
        == {doc_id: filtered[doc_id] for doc_id in component_ids.values()}
        != filtered
    )

    spans = brute_force.repeated_spans(deduped, 200)
    remaining_bytes = {
        doc_id: brute_force.remove_spans(text.encode(), spans.get(doc_id, []))
        for doc_id, text in deduped.items()
    }
    assert spans and stripped == {
        doc_id: data.decode(errors="ignore")
        for doc_id, data in remaining_bytes.items()
        if data.strip()
    }
    assert collect_by_doc_id(tables[2], "n_chars") == {
        doc_id: len(text) for doc_id, text in stripped.items()
    }

    mixed = collect_multiset(tables[3], "doc_id", "text")
    assert set(mixed) < set(stripped.items()) and 1 < max(mixed.values()) <= 3
    assert collect_multiset(pieces.where("start = 0"), "doc_id") == Counter(
        {(doc_id,): n for (doc_id, _), n in mixed.items()}
    )


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, empty_corpus
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, random_text(1, 40))] * 2,
        (4, random_text(1, 40)),
        (5, random_text(2, 50_000)),
    ]
    docs = original = make_documents_df(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, empty_corpus).toArrow())
        assert_columns_intact(docs, original)
    pieces = corpus_pipeline.pack_into_sequences(spark, docs, empty_corpus)
    assert set(collect_by_doc_id(pieces.where("start = 0"))) == {1, 2, 3, 5}
