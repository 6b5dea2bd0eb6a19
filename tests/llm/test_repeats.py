import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm import queries
from runledger.llm.repeats import (
    strip_repeated_bytes,
    deduplicate_substrings,
    find_repeated_spans,
)
from runledger.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_intact,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    random_text,
    read_sample_column,
)


def collect_spans_by_id(df) -> dict:
    return {
        doc_id: [tuple(span) for span in spans]
        for doc_id, spans in collect_by_doc_id(df, "spans").items()
    }


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a" * 30, b"ab" * 9, b"\0", b"\xff", b"a", b"b"]),
        min_size=1,
        max_size=30,
    ),
    st.integers(1, 70),
    st.integers(1, 3),
)
def test_deep_shallow_sort_builds_suffix_array(fragments, depth, bucket_count):
    text = b"".join(fragments).ljust(depth)
    keys = [
        (start % bucket_count, text[start : start + depth])
        for start in range(len(text) - depth + 1)
    ]
    suffixes = np.arange(len(keys))
    order, tie_counts = sort_suffixes(
        np.frombuffer(text, np.uint8), suffixes, suffixes % bucket_count, depth
    )
    assert [keys[suffix] for suffix in order] == sorted(keys)
    assert tie_counts.tolist() == [
        len(list(group)) for _, group in groupby(sorted(keys))
    ]


@pytest.mark.parametrize(
    "length, bucket_pieces", [(200, 1024), (200, 4), (12, 8), (1, 16)]
)
def test_repeated_spans_match_brute_force(spark, length, bucket_pieces):
    rng = random.Random(3)
    passage = random_text(0, 70)
    texts = [
        f"{random_text(n, n % 40)} {passage} {random_text(-n - 500, n % 37)}"
        for n in range(1, 50)
    ]
    texts += [f"{n}{passage[: 196 + n]}{n}" for n in range(8)]
    texts += [replace_random_words(random_text(77, 300), n, n % 6) for n in range(20)]
    texts += [
        "".join(rng.choices(["ab" * 40, "a" * 90, "é", "b"], k=12)) for _ in range(30)
    ]
    texts += ["".join(rng.choices("ab", k=60)) for _ in range(20)]
    texts = dict(enumerate(texts))
    actual = find_repeated_spans(make_documents_df(spark, texts), length, bucket_pieces)
    assert collect_spans_by_id(actual) == brute_force.repeated_spans(texts, length)


def test_sample_corpus_span_removal_matches_brute_force(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    spans = brute_force.repeated_spans(texts, 200)
    actual = collect_by_doc_id(queries.repeated_passages(spark, sample_dir))
    for doc_id, text in texts.items():
        data = text.encode()
        doc_spans = spans.get(doc_id, [])
        stripped = brute_force.remove_spans(data, doc_spans)
        assert actual[doc_id][1:] == (
            len(data),
            len(data) - len(stripped),
            len(doc_spans),
            hashlib.sha256(stripped).hexdigest(),
        )


def test_handles_boundary_lengths_and_edge_case_rows(spark):
    text = random_text(1, 200)
    long_text = random_text(2, 200_000)
    rows = [
        (1, "x" * 200),
        (2, "y" * 201),
        (3, text[:199]),
        (4, text[199:398]),
        (5, text),
        (6, None),
        (7, ""),
        (8, f"{long_text}#{long_text[70_000:70_300]}"),
        (9, "ha " * 700_000),
        (10, random_text(3, 99)),
        (10, random_text(3, 99)),
        (None, text),
    ]
    assert collect_spans_by_id(
        strip_repeated_bytes(make_documents_df(spark, rows))
    ) == {
        **dict.fromkeys([1, 3, 4, 5, 6, 7, 10], []),
        2: [(0, 201)],
        8: [(70_000, 70_300), (len(long_text) + 1, len(long_text) + 301)],
        9: [(0, 2_100_000)],
    }


def test_substring_deduplication_preserves_valid_utf8_and_columns(spark):
    passage = random_text(1, 60)
    docs = make_documents_df(
        spark,
        {
            1: f"one{passage}é.",
            2: f"two{passage}è!",
            3: f" {passage}\n",
            4: None,
            5: "",
            6: "own",
        },
    )
    cleaned = deduplicate_substrings(docs)
    assert collect_by_doc_id(cleaned, "text") == {
        1: "one.",
        2: "two!",
        4: None,
        5: "",
        6: "own",
    }
    assert_columns_intact(cleaned, docs)
