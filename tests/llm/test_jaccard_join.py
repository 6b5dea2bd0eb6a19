import random
from collections import Counter

import pytest

from runledger.llm import jaccard_join, queries
from runledger.llm.components import find_components
from runledger.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import collect_multiset, make_df
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_intact,
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    random_text,
    read_sample_column,
)


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus with near-threshold clusters, chained edits, duplicates, a shared header and a tiny vocabulary."""
    rng, header = random.Random(5), random_text(0, 12)
    texts = [
        replace_random_words(random_text(1 + n % 3, 90), n, rng.randint(0, 3))
        for n in range(150)
    ]
    edited_text = random_text(9, 80)
    for step in range(25):
        texts.append(edited_text := replace_random_words(edited_text, 1000 + step, 1))
    texts += [f"{header} {random_text(100 + n, n % 5)}" for n in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def expected_groups(texts, shingle_size, min_percent):
    labels = brute_force.components(
        texts, brute_force.find_jaccard_pairs(texts, shingle_size, min_percent)
    )
    return {
        doc_id: (len(brute_force.get_shingles(text, shingle_size)), labels[doc_id])
        for doc_id, text in texts.items()
    }


def collect_groups(df):
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_by_doc_id(df).items()
    }


@pytest.mark.parametrize(
    "words, percent, shard_postings", [(4, 85, 2**20), (5, 80, 2000)]
)
def test_links_and_groups_match_brute_force(
    spark, monkeypatch, words, percent, shard_postings
):
    monkeypatch.setattr(jaccard_join, "_TILE_MEMBERS", 16)
    texts = make_near_duplicate_corpus()
    join = JaccardJoin.of(
        make_documents_df(spark, texts), words, percent, shard_postings
    )
    assert collect_groups(join.groups()) == expected_groups(texts, words, percent)

    representatives = {
        doc_id: texts[doc_id]
        for doc_id in collect_by_doc_id(join.members, "class_id").values()
    }
    links = brute_force.find_jaccard_pairs(representatives, words, percent)
    assert collect_multiset(join.links(), "high", "low", "overlap") == {
        (*pair, overlap): 1 for pair, overlap in links.items()
    }


def test_groups_match_brute_force_with_relayed_shuffle(spark, monkeypatch):
    monkeypatch.setattr("runledger.llm.parcels._MAX_DIRECT_PARTS", 1)
    texts = make_near_duplicate_corpus()
    join = JaccardJoin.of(make_documents_df(spark, texts), shard_postings=1500)
    assert collect_groups(join.groups()) == expected_groups(texts, 5, 80)


def test_link_counts_include_exact_duplicates(spark):
    texts = make_near_duplicate_corpus() | {1: None, 2: None}
    expected = Counter(
        doc_id
        for pair in brute_force.find_jaccard_pairs(texts, 5, 80)
        for doc_id in pair
    )
    actual = collect_by_doc_id(
        JaccardJoin.of(make_documents_df(spark, texts)).link_counts(), "n_links"
    )
    assert actual == {doc_id: expected[doc_id] for doc_id in texts}


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = read_sample_column(sample_dir, "documents", "text")
    assert collect_groups(
        queries.similar_documents(spark, sample_dir)
    ) == expected_groups(texts, 4, 85)


def test_handles_threshold_boundaries_and_edge_cases(spark):
    words = random_text(1, 23).split()
    long_text = random_text(2, 300_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:-3])),
        (3, " ".join(words[4:])),
        (4, "Two  WORDS"),
        (5, "two\twords\n"),
        (6, "É"),
        (7, "é"),
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, long_text),
        (12, replace_random_words(long_text, 1, 50)),
        (13, "a lesser text"),
        (13, "two words"),
        (13, "two words"),
        (None, "two words"),
    ]
    assert collect_groups(
        find_near_duplicate_groups(make_documents_df(spark, rows), 4, 85)
    ) == {
        **{
            1: (20, 1),
            2: (17, 1),
            3: (16, 3),
            4: (1, 4),
            5: (1, 4),
            6: (1, 6),
            7: (1, 7),
        },
        **{
            8: (0, 8),
            9: (0, 9),
            10: (0, 10),
            11: (299_997, 11),
            12: (299_997, 11),
            13: (1, 4),
        },
    }


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = random_text(1, 200)
    docs = make_documents_df(
        spark,
        [
            (3, text),
            (3, text),
            (1, replace_random_words(text, 1, 2)),
            (2, None),
            (4, None),
            (5, random_text(2, 9)),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert set(collect_by_doc_id(deduplicated)) == {1, 2, 4, 5}
    assert_columns_intact(deduplicated, docs)


def test_merges_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("runledger.llm.components._LINKS_PER_TASK", 10)
    rng = random.Random(1)
    edges = [tuple(sorted(rng.sample(range(120), 2), reverse=True)) for _ in range(70)]
    result = find_components(make_df(spark, "high BIGINT, low BIGINT", edges))
    assert dict(result.collect()) == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
