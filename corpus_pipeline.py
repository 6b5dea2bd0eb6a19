"""Five-stage pipeline that turns a raw corpus into packed training sequences.

    spark-submit corpus_pipeline.py DATA OUT

`DATA` contains `documents.parquet` and `labels.parquet`. Each stage's result is written under `OUT` and read
back by the next, so no stage depends on the executors that ran an earlier one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.corpus import read_corpus
from runledger.llm.importance import filter_high_quality, filter_resampled
from runledger.llm.jaccard_join import drop_near_duplicates
from runledger.llm.mixing import mix_sources, cyclic_weights
from runledger.llm.packing import pack_documents
from runledger.llm.queries import SOURCE_WEIGHTS
from runledger.llm.repeats import deduplicate_substrings
from runledger.session import build_session, materialize_to_parquet
from runledger.sinks.outputs import Outputs


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled high quality as the target distribution."""
    target_docs = filter_high_quality(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return filter_resampled(docs, target_docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (at least 80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and recompute `n_chars`."""
    return deduplicate_substrings(docs, length=200).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their `doc_id`."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Without `out_dir`, stage outputs last only as long as the session."""
    df = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, df, sf_dir)
        df = (
            Outputs(spark, out_dir).store(name, result_df)
            if out_dir
            else materialize_to_parquet(result_df)
        )
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="folder below which each stage's table is written")
    options = parser.parse_args()
    run(build_session(), options.data, options.out)
