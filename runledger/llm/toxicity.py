"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

A sentence's score is the maximum of its word scores, so training uses multiple-instance learning with
sentences as bags of words (Andrews et al., 2002): the top-scoring word must be above the margin in a toxic
sentence and below it in a clean one. The kernel lets `idiiot`, `id1iot` or `idot` score like `idiot`.
Logistic regression then calibrates a text's sentence scores into the probability that it is toxic.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import broadcast_if_small
from runledger.llm.arrays import split_batches
from runledger.llm.corpus import repartition_if_small, valid_text
from runledger.llm.sentences import Sentences
from runledger.llm.string_kernel import (
    MAX_WORD_CHARS,
    SubsequenceKernel,
    fit_nystrom_svm,
)
from runledger.llm.workers import map_batches

_TRAINING_ROUNDS = 4
_SVM_COST = 10.0
_MAX_WITNESSES = 1000
_NEW_CLEAN_WORDS = 600
_MISSPELLINGS = 1000
_STEM_LENGTHS = (4, 6, MAX_WORD_CHARS)
_MEGABYTES_PER_VOCABULARY = 16


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted word-level SVM and its probability calibration.

    A word's margin is `bias` plus the dot product of `coefficients` and its kernel values against `landmarks`.
    `calibration` holds the logistic regression weights for the text-level features.
    """

    kernel: SubsequenceKernel
    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16 * 2**20,
    num_landmarks: int = 384,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a model on a sample of the labelled `docs`, limited to `max_rows` rows and `max_bytes` of text.

    `labels` has `doc_id` and `toxic` (0 or 1); a row may be one sentence or a whole document. Null labels
    and ids are skipped, and a document with conflicting labels counts as toxic. Sampling hashes the ids,
    so it is deterministic. If no word is associated with toxicity, every text scores the toxic base rate.
    """
    sample = _collect_labelled_sample(docs, labels, max_rows, max_bytes)
    texts = [batch["text"] for batch in split_batches(sample.to_batches())]
    sentences = Sentences.of(texts or [pa.array([], pa.string())])
    is_toxic = sample["toxic"].to_numpy()
    association = _score_toxic_association(sentences, is_toxic[sentences.texts])
    # In a toxic text, sentences without an associated word may or may not be clean, so they stay unlabelled (0).
    bag_labels = np.where(
        is_toxic[sentences.texts], sentences.greatest(association) > 0, -1
    )
    landmarks, coefficients, bias, margins = _fit_multi_instance_svm(
        kernel, sentences, bag_labels, association, num_landmarks
    )
    calibration = _fit_logistic(
        _build_text_features(sentences, margins, len(sample)), is_toxic
    )
    return ToxicityModel(kernel, landmarks, coefficients, bias, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the number of `toxic_sentences` for each full text.

    Rows are scored independently, so duplicate rows and null ids are preserved. A null or empty text gets
    the same score as a text with no toxic words.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(split_batches(batches), _MEGABYTES_PER_VOCABULARY):
            rows = pa.Table.from_batches(batch_group)
            sentences = Sentences.of(rows["text"].chunks)
            weight_table = model.kernel.weight_table(
                model.landmarks, model.coefficients
            )
            margins = (
                model.kernel.weighted_sums(sentences.vocabulary, weight_table)
                + model.bias
            )
            scores = _sigmoid(
                _build_text_features(sentences, margins, len(rows)) @ model.calibration
            )
            toxic_counts = np.bincount(
                sentences.texts[sentences.greatest(margins > 0)], minlength=len(rows)
            )
            yield from pa.table(
                {
                    "doc_id": rows["doc_id"],
                    "score": scores,
                    "toxic_sentences": toxic_counts,
                }
            ).to_batches()

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("bigint"), valid_text())
    )
    return map_batches(
        texts, score_batches, "doc_id BIGINT, score DOUBLE, toxic_sentences BIGINT"
    )


def _collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a bounded sample of `text` and `toxic`. Sizes are collected first to avoid fetching excess text."""
    id_hash = F.xxhash64("doc_id")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    texts = docs.select("doc_id", valid_text())
    candidates = texts.join(
        broadcast_if_small(doc_labels.orderBy(id_hash, "doc_id").limit(max_rows)),
        "doc_id",
    )
    sizes = candidates.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    sample_ids = []
    for doc_id, num_rows, num_bytes in (
        sizes.orderBy(id_hash, "doc_id").limit(max_rows).collect()
    ):
        if num_rows <= max_rows and num_bytes <= max_bytes:
            sample_ids.append(doc_id)
            max_rows = max_rows - num_rows
            max_bytes = max_bytes - num_bytes
    sample_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(sample_ids, pa.int64())})
    )
    sample = candidates.join(F.broadcast(sample_ids_df), "doc_id").toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _score_toxic_association(
    sentences: Sentences, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Score how strongly each word, or one of its stems, is associated with toxic texts; 0 if not significant.

    The scores determine which sentences of a toxic text are labelled toxic. Words are counted once per
    distinct bigram (the word and its predecessor), so duplicate texts and repeated lines add no evidence.
    """
    vocab_size = len(sentences.vocabulary)
    is_toxic = np.repeat(in_toxic_text, sentences.sizes)
    bigrams = sentences.words.astype(np.int64) * vocab_size + np.roll(
        sentences.words, 1
    )
    toxic_counts, clean_counts = (
        np.bincount(
            _deduplicate_sorted(bigrams[mask]) // vocab_size, minlength=vocab_size
        )
        for mask in (is_toxic, ~is_toxic)
    )
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    association = np.zeros(vocab_size)
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(
            pa.array(sentences.vocabulary.astype(f"U{length}"), pa.string())
        )
        stem_ids = stems.indices.to_numpy()
        num_toxic = np.bincount(stem_ids, toxic_counts)
        num_clean = np.bincount(stem_ids, clean_counts)
        rate = (num_toxic / (num_toxic + num_clean)).clip(1e-9, 1 - 1e-9)
        log_likelihood_ratio = num_toxic * np.log(
            rate / base_rate
        ) + num_clean * np.log((1 - rate) / (1 - base_rate))
        is_significant = (rate > (1 + base_rate) / 2) & (
            log_likelihood_ratio > np.log(vocab_size + 1)
        )
        association = np.maximum(
            association, np.where(is_significant, log_likelihood_ratio, 0)[stem_ids]
        )
    return np.where(toxic_counts > clean_counts, association, 0)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def _fit_multi_instance_svm(
    kernel: SubsequenceKernel,
    sentences: Sentences,
    bag_labels: np.ndarray,
    association: np.ndarray,
    num_landmarks: int,
) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Alternate between selecting each labelled sentence's top-scoring word and fitting the SVM on those words.

    Returns the landmarks, their coefficients, the bias, and the margin of every word in the vocabulary.
    Hard negatives (the top-scoring words of clean sentences) accumulate across rounds, highest margin first.
    """
    vocabulary = sentences.vocabulary
    rng = np.random.default_rng(0)
    if not ((bag_labels > 0).any() and (bag_labels < 0).any()):
        return vocabulary[:0], np.zeros(0), -1.0, np.full(len(vocabulary), -1.0)
    clean_counts = np.bincount(
        sentences.words[np.repeat(bag_labels < 0, sentences.sizes)],
        minlength=len(vocabulary),
    )
    margins = association + rng.random(len(vocabulary))
    negatives = np.zeros(0, np.int64)
    for _ in range(_TRAINING_ROUNDS):
        top_words = sentences.greatest_words(margins)
        witnesses, counts = np.unique(top_words[bag_labels > 0], return_counts=True)
        most_frequent = np.argsort(-counts, kind="stable")[:_MAX_WITNESSES]
        witnesses = witnesses[most_frequent]
        counts = counts[most_frequent]
        hard_negatives = _top_words_by_margin(
            np.setdiff1d(top_words[bag_labels < 0], negatives),
            margins,
            _NEW_CLEAN_WORDS,
        )
        negatives = np.concatenate([negatives, hard_negatives])

        toxic_landmarks = witnesses[: num_landmarks // 2]
        clean_landmarks = _top_words_by_margin(
            np.setdiff1d(negatives, witnesses),
            margins,
            num_landmarks - len(toxic_landmarks),
        )
        landmarks = vocabulary[np.concatenate([toxic_landmarks, clean_landmarks])]
        typo_sources = rng.choice(
            vocabulary[witnesses],
            min(_MISSPELLINGS, 4 * counts.sum()),
            p=counts / counts.sum(),
        )
        words = [
            *vocabulary[negatives],
            *vocabulary[witnesses],
            *(_add_typo(word, rng) for word in typo_sources),
        ]
        costs = _SVM_COST * np.concatenate(
            [
                np.sqrt(clean_counts[negatives]),
                np.sqrt(counts),
                np.full(len(typo_sources), 0.1),
            ]
        )
        labels = np.where(np.arange(len(words)) < len(negatives), -1.0, 1.0)
        coefficients, bias = fit_nystrom_svm(kernel, words, labels, costs, landmarks)
        margins = (
            kernel.weighted_sums(
                vocabulary, kernel.weight_table(landmarks, coefficients)
            )
            + bias
        )
    return landmarks, coefficients, bias, margins


def _top_words_by_margin(
    word_ids: np.ndarray, margins: np.ndarray, count: int
) -> np.ndarray:
    return word_ids[np.argsort(-margins[word_ids], kind="stable")[:count]]


def _add_typo(word: str, rng: np.random.Generator) -> str:
    """Insert a random character, as data augmentation that makes the SVM robust to such misspellings."""
    position = rng.integers(1, max(len(word), 2))
    alphabet = ascii_lowercase + digits
    return word[:position] + alphabet[rng.integers(len(alphabet))] + word[position:]


def _build_text_features(
    sentences: Sentences, margins: np.ndarray, num_texts: int
) -> np.ndarray:
    """Build each text's features: an intercept and the log-scaled soft count and density of toxic sentences."""
    scores = (0.5 + sentences.greatest(margins.astype(np.float32))).clip(0, 1)
    toxic_counts = np.bincount(sentences.texts, scores, num_texts)
    word_counts = np.bincount(sentences.texts, sentences.sizes, num_texts)
    return np.column_stack(
        [
            np.ones(num_texts),
            np.log1p(toxic_counts),
            np.log1p(300 * toxic_counts / (word_counts + 50)),
        ]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - l2_penalty * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
