import textwrap

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from runledger.llm import queries
from runledger.llm.license_templates import TEMPLATES
from runledger.llm.licenses import align, scan_licenses, winnow
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    replace_random_words,
    random_text,
    read_sample_column,
)

WORDS = st.lists(st.integers(0, 3), min_size=4, max_size=14)


@given(WORDS, WORDS)
def test_wide_band_finds_optimal_local_alignment(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        match_score = 2 if template[i] == words[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    alignment = align(template, words, diagonal=0, band=14)
    assert alignment.score == scores.max()
    assert all(template[i] == words[j] for i, j in alignment.pairs)


@given(WORDS)
def test_winnowing_selects_minimum_hash_of_every_window(hashes):
    positions = winnow(np.array(hashes), 4)
    for start in range(len(hashes) - 3):
        assert min(hashes[start : start + 4]) in [
            hashes[pos] for pos in positions if start <= pos < start + 4
        ]


def test_identifies_and_locates_every_template(spark):
    notices = [
        textwrap.fill(" ".join(template.text.upper().split()), 60).replace(
            "\n", "\n # "
        )
        for template in TEMPLATES
    ]
    texts = {
        n: f"é😀 {random_text(n, 50)} “{notice}” {random_text(-n - 99, 50)}"
        for n, notice in enumerate(notices)
    }
    for n, [match] in collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "matches"
    ).items():
        assert (match.license, match.form, match.coverage) == (*TEMPLATES[n][:2], 1.0)
        assert texts[n][match.start : match.end] == notices[n].rstrip("./")


def test_coverage_reflects_edits_and_near_misses_do_not_match(spark):
    words = TEMPLATES[0].text.split()
    texts = {
        1: replace_random_words(
            " ".join([*words[:60], random_text(1, 8), *words[60:100], *words[106:]]),
            1,
            10,
        ),
        2: " ".join(words[:60]),
        3: "Released under the Unknown License.",
        4: "Licensed under the Apache License, Version 1.1.",
        5: "All the rights were reserved.",
    }
    matches_by_doc_id = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "matches"
    )
    [match] = matches_by_doc_id.pop(1)
    assert match.license == "MIT" and 0.88 < match.coverage < 0.93
    assert not any(matches_by_doc_id.values())


def test_handles_edge_cases_and_many_matches_in_long_text(spark):
    notice = "All rights reserved. "
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, f"{random_text(1, 300_000)} {notice * 2000}"),
    ]
    match_counts = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "size(matches)"
    )
    assert collect_multiset(match_counts) == {
        (1, 0): 1,
        (2, 0): 1,
        (None, 1): 1,
        (3, 1): 2,
        (4, 2000): 1,
    }


def test_sample_corpus_findings_match_substring_search(spark, sample_dir):
    notices = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    findings = collect_by_doc_id(queries.license_findings(spark, sample_dir))
    for doc_id, text in read_sample_column(sample_dir, "documents", "text").items():
        assert {
            license_id for notice, license_id in notices.items() if notice in text
        } <= {findings[doc_id].license}
        assert (
            findings[doc_id].license is None
            or "licens" in text.lower()
            or "reserved" in text.lower()
        )
