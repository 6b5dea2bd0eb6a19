import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runledger.llm import packing, queries
from runledger.llm.packing import (
    assemble_sequences,
    attention_cost,
    pack_sequences,
    pack_documents,
)
from runledger.llm.tokenizing import Encoder, read_tokenizer
from tests.helpers import collect_multiset, get_final_plan
from tests.llm.corpora import make_documents_df, random_text, read_sample_column

SPACES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1f",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
FRAGMENTS = [
    *SPACES,
    "a",
    "It",
    "'s",
    "'",
    "7",
    ".",
    "!?",
    "é",
    "í",
    "×",
    "Ωя",
    "日本",
    "😀",
    "\0",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def assert_contiguous(spans, total=None, at_most=None):
    end = 0
    for start, length in sorted(spans):
        assert start == end and length > 0
        end += length
    assert end == (total or end) and end <= (at_most or end)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, ids_of, texts):
    actual = encoder.encode([pa.array(texts), pa.array(texts[::-1])])
    assert [ids.tolist() for ids in actual] == [
        ids_of(text) for text in texts + texts[::-1]
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    text = "It's  TWO.\nLines"
    [ids] = Encoder(tokenizer_json).encode([pa.array([text])])
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(1, 40), max_size=40))
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths):
    pieces = list(pack_sequences(lengths, 16, 32))
    for document, length in enumerate(lengths):
        assert_contiguous(
            [
                (piece.start, piece.length)
                for piece in pieces
                if piece.document == document
            ],
            total=length,
        )
    sequences = {piece.sequence for piece in pieces}
    for sequence in sequences:
        assert_contiguous(
            [
                (piece.offset, piece.length)
                for piece in pieces
                if piece.sequence == sequence
            ],
            at_most=16,
        )
    assert len(sequences) == -(-sum(lengths) // 16)


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    # Two pieces of length 4 use more capacity than one of length 7, but have a lower attention cost.
    assignments = [
        (piece.length, piece.sequence)
        for piece in pack_sequences([2, 4, 7, 4, 1], 10, 1)
    ]
    assert assignments == [(7, 0), (4, 1), (4, 1), (2, 1), (1, 0)]


def test_balances_attention_cost_better_than_sequential_packing():
    rng = random.Random(1)
    lengths = [rng.randint(10, 500) for _ in range(2000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for piece in pack_sequences(lengths, 1024, 1024):
        balanced_costs[piece.sequence] += attention_cost(piece.length, 1024)
    boundaries = np.union1d(np.cumsum([0, *lengths]), np.arange(0, sum(lengths), 1024))
    for start, length in zip(boundaries, np.diff(boundaries)):
        sequential_costs[start // 1024] += attention_cost(length, 1024)
    assert np.std(list(balanced_costs.values())) < 0.6 * np.std(
        list(sequential_costs.values())[:-1]
    )


def test_packs_entire_sample_corpus_with_little_padding(spark, sample_dir, ids_of):
    ids = {
        doc_id: [*ids_of(text), 0]
        for doc_id, text in read_sample_column(sample_dir, "documents", "text").items()
    }
    spans_by_document = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        tokens = np.array(ids[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(tokens),
            zlib.crc32(tokens[piece.start :][: piece.length]),
        )
        spans_by_document[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, tokens in ids.items():
        assert_contiguous(spans_by_document[doc_id], total=len(tokens))
    for spans in spans_by_sequence.values():
        assert_contiguous(spans, at_most=1024)
    assert sum(map(len, ids.values())) > 0.995 * 1024 * len(spans_by_sequence)


def test_packs_edge_case_and_duplicate_rows_independently_of_partitioning(
    spark, ids_of
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, random_text(1, 60_000)),
        *[(4, random_text(2, 30))] * 200,
    ]
    docs = make_documents_df(spark, rows)
    pieces = pack_documents(docs, capacity=64, pool_bytes=100_000)
    packed = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        packed[piece.doc_id, piece["copy"]] += np.frombuffer(
            piece.token_ids, "<u4"
        ).tolist()
    expected = {
        (doc_id, n): [*ids_of(text), 0]
        for (doc_id, text), k in Counter(rows).items()
        for n in range(k)
    }
    assert packed == expected
    assert collect_multiset(
        pack_documents(docs.repartition(3), capacity=64, pool_bytes=100_000)
    ) == collect_multiset(pieces)


def test_few_duplicates_need_one_shuffle_and_match_prenumbered_packing(
    spark, monkeypatch
):
    rows = [
        (doc_id, random_text(doc_id, 40))
        for doc_id in range(60)
        for _ in range(1 + doc_id % 4)
    ]
    docs = make_documents_df(
        spark, [*rows, (None, None), (None, None), (0, "another text under a known id")]
    )
    pieces = pack_documents(docs, capacity=64, pool_bytes=5_000)
    assert get_final_plan(pieces).count("Exchange") == 1
    monkeypatch.setattr(packing, "most_rows_per", lambda df, key: 1_000_000)
    assert collect_multiset(
        pack_documents(docs, capacity=64, pool_bytes=5_000)
    ) == collect_multiset(pieces)


def test_sequences_are_assembled_in_order_and_padded(spark, ids_of):
    pieces = pack_documents(
        make_documents_df(spark, {1: "one", 2: "two more words"}), capacity=8
    )
    [sequence] = assemble_sequences(pieces, capacity=8, pad_id=7).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [
        *ids_of("two more words"),
        0,
        *ids_of("one"),
        0,
        7,
        7,
    ]
    assert sequence.piece_lengths == [4, 2]
