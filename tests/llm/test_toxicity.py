import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from runledger.llm import queries
from runledger.llm.sentences import Sentences
from runledger.llm.string_kernel import SubsequenceKernel
from runledger.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import collect_multiset, make_df
from tests.llm.corpora import collect_by_doc_id, make_documents_df, read_sample_column

# All sentences below, including insults and obfuscated spellings, are synthetic test data.
NEUTRAL_WORDS = """you we they are have seen made a the that such quite very kind idea radio morning close stupor garden
    letter river window pilot baron studio most other simple person today friend story lesson""".split()
INSULTS = ["idiot", "moron", "stupid", "worthless"]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def sentence(seed: int, *inserted: str) -> str:
    rng = random.Random(seed)
    words = [*rng.choices(NEUTRAL_WORDS, k=8), *inserted]
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        n: sentence(n, INSULTS[n % 4]) if n < 120 else sentence(n) for n in range(600)
    }
    labels = [(n, int(n < 120)) for n in texts] + [
        (1, 0),
        (700, None),
        (None, 1),
        (701, 0),
        (702, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        make_documents_df(spark, texts | {700: "x", 701: None, 702: ""}),
        make_df(spark, LABEL_SCHEMA, labels),
    )


def test_subsequence_kernel_matches_brute_force():
    kernel = SubsequenceKernel()
    words = ["idiot", "idiiot", "a", "banana", "ñandú", "worthlessnesses"]

    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in (
            combo
            for n in kernel.lengths
            for combo in combinations(range(len(padded)), n)
        ):
            weights["".join(padded[i] for i in indices)] += kernel.decay ** (
                indices[-1] - indices[0] + 1 - len(indices)
            )
        return {
            key: value / np.linalg.norm(list(weights.values()))
            for key, value in weights.items()
        }

    vectors = [extract_features(word) for word in words]
    expected = np.array(
        [
            [sum(value * b.get(key, 0) for key, value in a.items()) for b in vectors]
            for a in vectors
        ]
    )
    assert kernel.matrix(words, words) == pytest.approx(expected, abs=1e-3)
    coefficients = np.arange(len(words)) - 2.0
    table = kernel.weight_table(words, coefficients)
    assert kernel.weighted_sums(words, table) == pytest.approx(
        expected @ coefficients, abs=1e-3
    )


def test_splits_texts_into_sentences_of_normalized_words():
    sentences = Sentences.of(
        [
            pa.array(["A b.c! D-e\n** f", "", "?"]),
            pa.array(["so x y z", "abcdefghijklmnopqrst"]),
        ]
    )
    assert [
        " ".join(words)
        for words in np.split(
            sentences.vocabulary[sentences.words], sentences.starts[1:]
        )
    ] == [*["a bc", "de", "f", "so xyz", "abcdefghijklmnop ijklmnopqrst"]]
    assert sentences.texts.tolist() == [0, 0, 0, 3, 4]


def test_flags_obfuscated_insults_but_not_neutral_sentences(spark, model):
    obfuscated_insults = [
        "IDIOT",
        "i.d.i.o.t",
        "m o r o n",
        "idiiot",
        "id1iot",
        "stuupid",
        "st*upid",
        "worthxless",
        "wrthless",
    ]
    toxic_texts = {
        n: f"You are such {word} today." for n, word in enumerate(obfuscated_insults)
    }
    neutral_texts = {n: sentence(n) for n in range(1000, 1100)}
    scores = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, toxic_texts | neutral_texts), model),
        "score",
    )
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == set(
        toxic_texts
    )


def test_handles_edge_case_rows_and_flags_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(map(sentence, range(30_000))) + " You idiot."
    scored = score_toxicity(
        make_documents_df(
            spark, [(1, None), (2, ""), (2, ""), (None, "!?"), (3, long_text)]
        ),
        model,
    )
    assert collect_multiset(scored, "doc_id", "toxic_sentences") == {
        (1, 0): 1,
        (2, 0): 2,
        (None, 0): 1,
        (3, 1): 1,
    }
    assert all(
        0 <= row.score < 0.1 for row in scored.where("toxic_sentences = 0").collect()
    )


def test_predicts_base_rate_when_features_are_uninformative(spark):
    docs = make_documents_df(spark, dict.fromkeys(range(100), "The same words."))
    model = train_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, [(n, int(n < 20)) for n in range(100)])
    )
    assert list(
        collect_by_doc_id(score_toxicity(docs, model), "score").values()
    ) == pytest.approx([0.2] * 100, abs=0.01)


def test_held_out_f1_score_on_sample_corpus(spark, sample_dir):
    scores = collect_by_doc_id(queries.toxicity_scores(spark, sample_dir))
    labels = read_sample_column(sample_dir, "labels", "toxic")
    confusion = Counter(
        (toxic, scores[doc_id].predicted)
        for doc_id, toxic in labels.items()
        if scores[doc_id].held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )
