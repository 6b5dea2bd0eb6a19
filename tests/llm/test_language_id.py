import zlib

import numpy as np
import pyarrow as pa
import pytest

from runledger.llm import queries
from runledger.llm.language_id import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_column,
)

# Synthetic languages with overlapping alphabets, enough to need more than one bitmask byte.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyz"[2 * n : 2 * n + 6] for n in range(10)
} | {"greek": "αβγδεζ"}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, random_text(n, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(10)
    ]
    rows += [
        (1, None, "mute"),
        (2, "12 34", "digits"),
        (3, random_text(3, 50), None),
        (4, random_text(4, 9, "αβγδεζ"), "l0"),
    ]
    return train_language_filters(make_documents_df(spark, rows))


def test_identifies_language_of_unseen_texts(spark, filters):
    assert set(filters.languages) == set(ALPHABETS)
    texts = {
        n: random_text(999, 12, alphabet).upper()
        for n, alphabet in enumerate(ALPHABETS.values())
    }
    assert collect_by_doc_id(
        identify_languages(make_documents_df(spark, texts), filters), "lang_pred"
    ) == dict(enumerate(ALPHABETS))


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, filters):
    long_text = f"{random_text(1, 100_000, ALPHABETS['l1'])} {random_text(2, 150_000, ALPHABETS['l7'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + €"),
        (4, long_text),
        (None, "αβγ"),
        (5, "βγδ"),
        (5, "βγδ"),
    ]
    predictions = identify_languages(
        make_documents_df(spark, rows), filters
    ).selectExpr("doc_id", "lang_pred", "score > 0")
    assert collect_multiset(predictions) == {
        **dict.fromkeys(
            [(1, "und", False), (2, "und", False), (3, "und", False), (4, "l7", True)],
            1,
        ),
        (None, "greek", True): 1,
        (5, "greek", True): 2,
    }


def test_corrects_for_false_positives_in_saturated_bloom_filter():
    slots = (np.random.default_rng(1).random((1, 2**16)) < 0.8).astype(np.uint8)
    saturated_filter = LanguageFilters(["noise"], (5,), slots, np.array([0.8**3]))
    assert saturated_filter.shares(pa.array([random_text(1, 5000)]))[0, 0] < 0.03


def test_tie_break_prefers_language_with_more_training_text(spark):
    filters = train_language_filters(
        make_documents_df(spark, [(1, "same", "less"), *[(2, "same", "more")] * 2])
    )
    assert collect_by_doc_id(
        identify_languages(make_documents_df(spark, {1: "same"}), filters), "lang_pred"
    ) == {1: "more"}


def test_language_is_undetermined_without_labelled_examples(spark):
    docs = make_documents_df(spark, {1: "words"})
    assert collect_multiset(identify_languages(docs, train_language_filters(docs))) == {
        (1, "und", 0.0): 1
    }


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = collect_by_doc_id(queries.document_languages(spark, sample_dir))
    labels = read_sample_column(sample_dir, "documents", "lang")
    assert all(
        predictions[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in labels
    )
    assert (
        np.mean(
            [
                row.lang_pred == labels[doc_id]
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        > 0.97
    )
