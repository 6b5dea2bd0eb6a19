"""Queries that run each corpus operator on the full tables in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.corpus import read_corpus
from runledger.llm.importance import filter_high_quality, resample
from runledger.llm.jaccard_join import find_near_duplicate_groups
from runledger.llm.language_id import identify_languages, train_language_filters
from runledger.llm.licenses import scan_licenses
from runledger.llm.mixing import plan_mixture, cyclic_weights
from runledger.llm.packing import pack_documents
from runledger.llm.quality_rules import evaluate_quality
from runledger.llm.repeats import strip_repeated_bytes
from runledger.llm.toxicity import score_toxicity, train_toxicity_model
from runledger.llm.vector_search import quantize, top_inner_products

SOURCE_WEIGHTS = (5, 2, 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs, train_language_filters(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", scale=256).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = evaluate_quality(read_corpus(spark, data_dir, "documents"))
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each piece with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus(spark, data_dir, "documents"), capacity=1024, end_id=0
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 85% Jaccard similarity on four-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), words=4, percent=85
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of 20% of the documents from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "toxic_sentences"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every licence match with its coverage and span. A document with no matches gets one row of nulls."""
    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", F.inline_outer("matches")
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run importance resampling, weighting documents by their similarity to those labelled high quality."""
    docs = read_corpus(spark, data_dir, "documents")
    return resample(
        docs, filter_high_quality(docs, read_corpus(spark, data_dir, "labels"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    stripped = strip_repeated_bytes(
        read_corpus(spark, data_dir, "documents"), length=200
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return stripped.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture with cyclic source weights 5, 2, 1."""
    plan = plan_mixture(
        read_corpus(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
