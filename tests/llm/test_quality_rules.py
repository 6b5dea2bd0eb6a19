import random

from runledger.llm import queries
from runledger.llm.quality_rules import (
    filter_by_quality_rules,
    evaluate_quality,
    compute_text_metrics,
)
from tests.helpers import collect_multiset, get_final_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_intact,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    read_sample_column,
)

MEASURES = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def test_text_metrics_match_brute_force_and_use_no_python_udfs(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "#|", "\n", "\r", "\v", "😀", " ", "\x85", "<é>\n"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 11)], k=rng.randint(0, 60)))
        for _ in range(400)
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                None,
                "a a a a a",
                "a a a a a a",
                f"{random_text(1, 100_000)} " * 2,
            ]
        )
    )
    metrics = compute_text_metrics(make_documents_df(spark, texts)).select(
        "doc_id", *MEASURES
    )
    assert {doc_id: row[1:] for doc_id, row in collect_by_doc_id(metrics).items()} == {
        doc_id: brute_force.text_measures(text) for doc_id, text in texts.items()
    }
    assert not any(
        keyword in get_final_plan(metrics) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_quality_thresholds_adapt_to_language_and_source(spark):
    def make_table_text(seed):
        return random_text(seed, 60).replace(" ", "| ")

    rows = [(n, random_text(n, 60), "en", "books") for n in range(300)]
    rows += [(1000 + n, make_table_text(n), "en", None) for n in range(60)]
    rows += [
        (
            2000 + n,
            " ".join(2 * word for word in random_text(n, 60).split()),
            None,
            "books",
        )
        for n in range(60)
    ]
    rows += [
        (-1, make_table_text(0), "en", "books"),
        (-2, random_text(0, 60), None, "books"),
        (-3, random_text(1, 60).upper(), "en", "lone"),
    ]
    rejected = evaluate_quality(make_documents_df(spark, rows)).where("NOT kept")
    assert collect_by_doc_id(rejected, "failed_rules") == {
        -1: ["symbols"],
        -2: ["word_length"],
        -3: ["capitals"],
    }


def test_base_rules_handle_boundary_values_and_edge_case_rows(spark):
    repeated_ngram = random_text(9, 5)
    rows = [
        (1, random_text(1, 9)),
        (2, random_text(2, 10)),
        (3, None),
        (4, ""),
        (None, random_text(5, 30)),
        *[(5, random_text(6, 30))] * 2,
    ]
    rows += [
        (6, f"{repeated_ngram} {random_text(7, 40)} {repeated_ngram}"),
        (7, f"{repeated_ngram} {random_text(8, 39)} {repeated_ngram}"),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_multiset(evaluate_quality(docs), "doc_id", "base_failed") == {
        **dict.fromkeys(
            [
                (1, True),
                (2, False),
                (3, True),
                (4, True),
                (None, False),
                (6, False),
                (7, True),
            ],
            1,
        ),
        (5, False): 2,
    }
    filtered = filter_by_quality_rules(docs)
    assert collect_multiset(filtered, "doc_id") == {(2,): 1, (5,): 2}
    assert_columns_intact(filtered, docs)


def test_quality_verdicts_agree_with_sample_corpus_labels(spark, sample_dir):
    verdicts = collect_by_doc_id(queries.quality_verdicts(spark, sample_dir))
    labels = read_sample_column(sample_dir, "labels", "quality")
    outcomes = [
        (verdicts[doc_id].kept, expected)
        for doc_id, expected in labels.items()
        if not verdicts[doc_id].base_failed
    ]
    for label in (0, 1):
        matches = [
            predicted == expected
            for predicted, expected in outcomes
            if expected == label
        ]
        assert sum(matches) > 0.9 * len(matches)
