"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al., 2017).

The global shingle ordering is split into fragments, and each document into one segment per fragment.
The overlap of two documents is computed separately in each fragment and summed per pair.

Only candidate pairs that can still reach the threshold are verified. Documents with identical shingle
sets form an equivalence class, represented by its minimum id. Two classes must share one of their rarest
terms (the **prefix** filter), have enough remaining weight from that term on (the positional filter),
and have similar parity bits. None of the filters produces false negatives.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.llm.components import find_components
from runledger.llm.corpus import deduplicate_by_key, repartition_if_small
from runledger.llm.shingles import (
    FRAGMENT_PIVOTS,
    PARITY_WORDS,
    build_ordered_terms,
    summarize_sets,
)
from runledger.session import materialize_to_parquet

_TILE_MEMBERS = 1024


def find_near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and `class_id`; see `JaccardJoin`."""
    return JaccardJoin.of(docs, words, percent).groups()


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicate_ids = (
        find_near_duplicate_groups(docs, words, percent)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus index for matching documents whose shingle sets have a Jaccard similarity of at least `percent`%.

    Attributes:
        members: Each `doc_id`, its `n_shingles`, and `class_id`, the minimum id with the same shingle set.
    """

    members: DataFrame
    _classes: DataFrame
    _percent: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        words: int = 5,
        percent: int = 80,
        shard_postings: int = 2**20,
    ) -> Self:
        """Index the distinct shingles of `words` words in each full `text`, lower-casing ASCII letters only.

        A shorter text is a single shingle. A null text, or one without words, has no shingles and matches
        nothing. The threshold is inclusive. Rows with a null `doc_id` are dropped; for duplicate ids,
        the row with the greatest text is used.
        """
        if not 0 < percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        texts = repartition_if_small(
            deduplicate_by_key(
                docs.select(
                    F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
                )
            )
        )
        set_summaries = materialize_to_parquet(
            summarize_sets(texts, words, shard_postings)
        )
        representatives = (
            set_summaries.where("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first"))
        )
        members = materialize_to_parquet(
            skew_join(set_summaries, representatives, ["digest"], "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("first", "doc_id").alias("class_id"),
            )
        )
        classes = (
            build_ordered_terms(texts, set_summaries, words, shard_postings)
            .join(members.where("doc_id = class_id"), "doc_id", "left_semi")
            .join(set_summaries.select("doc_id", "size", "parity"), "doc_id")
            .where(100 * F.col("terms")[0]["rest"] >= percent * F.col("size"))
        )
        return cls(members, materialize_to_parquet(classes.hint("rebalance")), percent)

    def links(self) -> DataFrame:
        """Return `high`, `low`, `overlap` and `similarity` for every matching pair of classes.

        The output is quadratic in the size of a near-duplicate group, unlike that of `groups`.
        """
        singletons = self._classes.withColumn("component", F.col("doc_id"))
        return self._verified(self._pairs_between_components(singletons))

    def link_counts(self) -> DataFrame:
        """Return `members` with `n_links`, the number of other matching documents, including exact duplicates."""
        class_sizes = self.members.groupBy("class_id").agg(F.count("*").alias("copies"))
        symmetric_edges = F.stack(F.lit(2), "high", "low", "low", "high").alias(
            "own", "class_id"
        )
        neighbour_sizes = skew_join(
            self.links().select(symmetric_edges), class_sizes, ["class_id"]
        ).select("own", "copies")
        partial_counts = class_sizes.select(
            "class_id", (F.col("copies") - 1).alias("n")
        ).union(neighbour_sizes)
        counts = partial_counts.groupBy("class_id").agg(F.sum("n").alias("n_links"))
        return skew_join(self.members, counts, ["class_id"]).select(
            *self.members.columns, "n_links"
        )

    def groups(self) -> DataFrame:
        """Return `members` with `component_id`, the minimum id in each document's connected component.

        Pairs within a known component cannot change the result and are skipped. The first pass compares
        each class with the centre (most typical class) of each of its prefix terms, which connects a
        near-duplicate group in linear work. The second pass checks all pairs still in different components.
        """
        initial_components = materialize_to_parquet(
            find_components(
                materialize_to_parquet(self._verified(self._pairs_with_centres()))
            )
        )
        labelled_classes = materialize_to_parquet(
            _relabel_components(
                self._classes.withColumn("component", F.col("doc_id")),
                initial_components,
            )
        )
        cross_edges = self._verified(
            self._pairs_between_components(labelled_classes), "components"
        )
        endpoints = F.array_max("components").alias("high"), F.array_min(
            "components"
        ).alias("low")
        merged_components = find_components(
            materialize_to_parquet(cross_edges.select(*endpoints))
        )
        members = self.members.withColumn("component", F.col("class_id"))
        return _relabel_components(
            _relabel_components(members, initial_components), merged_components
        ).select(
            "doc_id", "n_shingles", F.col("component").alias("component_id"), "class_id"
        )

    def _prefixes(self, classes: DataFrame, *columns: Column | str) -> DataFrame:
        """Explode each class into its prefix terms, those with enough remaining weight to reach the threshold."""
        prefix = F.filter(
            "terms", lambda term: 100 * term["rest"] >= self._percent * F.col("size")
        )
        return classes.select("doc_id", "size", *columns, F.inline(prefix)).drop(
            "weight", "fragment"
        )

    def _pairs_with_centres(self) -> DataFrame:
        postings = self._prefixes(
            self._classes, (F.col("commonness") / F.col("size")).alias("typicality")
        )
        posting_struct = F.struct("typicality", "doc_id", "size", "rest")
        centres = postings.groupBy("term").agg(F.max(posting_struct).alias("b"))
        pairs = skew_join(
            postings.select("term", posting_struct.alias("a")), centres, ["term"]
        )
        return pairs.where(
            (F.col("a.doc_id") != F.col("b.doc_id")) & self._enough_left()
        ).select(*_pair_columns())

    def _pairs_between_components(self, classes: DataFrame) -> DataFrame:
        """For each prefix term, pair the classes outside its largest component with those in other components.

        Long posting lists are salted into tiles to spread their comparisons across tasks.
        """
        postings = self._prefixes(classes, "component", "parity")
        component_stats = postings.groupBy("term", "component").agg(
            F.count("*").alias("n"), F.min("size").alias("size")
        )
        shared_terms = (
            component_stats.groupBy("term")
            .agg(
                F.max(F.struct("n", "component"))["component"].alias("largest"),
                F.min("size").alias("least_size"),
                F.ceil(F.sum("n") / _TILE_MEMBERS).alias("tiles"),
                F.count("*").alias("n_components"),
            )
            .where("n_components > 1")
        )
        shared_postings = materialize_to_parquet(
            skew_join(postings, shared_terms, ["term"])
        )
        posting_struct = F.struct("doc_id", "size", "rest", "component", "parity")
        is_outside_largest = F.col("component") != F.col("largest")
        probe_postings = shared_postings.where(
            is_outside_largest
            & self._reaches(F.col("rest"), F.col("size") + F.col("least_size"))
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        salt = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
        pairs = probe_postings.select(
            "term", all_salts.alias("tile"), posting_struct.alias("a")
        ).join(
            shared_postings.select(
                "term", salt.alias("tile"), posting_struct.alias("b"), "largest"
            ),
            ["term", "tile"],
        )
        is_canonical_order = (F.col("b.component") == F.col("largest")) | (
            F.col("a.component") > F.col("b.component")
        )
        return pairs.where(
            is_canonical_order & self._enough_left() & self._alike_in_parity()
        ).select(
            *_pair_columns(),
            F.sort_array(F.array("a.component", "b.component")).alias("components")
        )

    def _verified(self, candidates: DataFrame, *extra_cols: str) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
        pair_cols = ["high", "low", "sizes", *extra_cols]
        segments = self._segments()
        with_high = skew_join(
            candidates.select(*pair_cols).distinct(),
            segments.toDF("high", "fragment", "a"),
            ["high"],
        )
        with_both = skew_join(
            with_high, segments.toDF("low", "fragment", "b"), ["low", "fragment"]
        )
        shared_weights = F.map_zip_with(
            "a", "b", lambda _, a, b: F.when(a == b, a).otherwise(0)
        )
        partial_overlap = F.aggregate(
            F.map_values(shared_weights),
            F.lit(0).cast("bigint"),
            lambda acc, weight: acc + weight,
        )
        overlap = F.col("overlap")
        total_size = F.col("sizes")
        return (
            with_both.select(*pair_cols, partial_overlap.alias("partial_overlap"))
            .groupBy(*pair_cols)
            .agg(F.sum("partial_overlap").alias("overlap"))
            .where(self._reaches(overlap, total_size))
            .select(
                "high",
                "low",
                overlap,
                (overlap / (total_size - overlap)).alias("similarity"),
                *extra_cols
            )
        )

    def _segments(self) -> DataFrame:
        """Split each class into one term-to-weight map per non-empty fragment."""

        def build_segment(fragment: Column) -> Column:
            terms = F.filter("terms", lambda term: term["fragment"] == fragment)
            return F.map_from_entries(
                F.transform(terms, lambda term: F.struct(term["term"], term["weight"]))
            )

        segments = F.transform(
            F.lit(list(range(len(FRAGMENT_PIVOTS) + 1))), build_segment
        )
        exploded = self._classes.select(
            "doc_id", F.posexplode(segments).alias("fragment", "segment")
        )
        return exploded.where(F.size("segment") > 0)

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check whether `overlap` meets the Jaccard threshold for two sets whose sizes sum to `total_size`."""
        return 100 * overlap >= self._percent * (total_size - overlap)

    def _enough_left(self) -> Column:
        """Check whether `a` and `b` can meet the threshold if this is their first shared term (positional filter)."""
        return self._reaches(
            F.least("a.rest", "b.rest"), F.col("a.size") + F.col("b.size")
        )

    def _alike_in_parity(self) -> Column:
        a = F.col("a.parity")
        b = F.col("b.parity")
        total_size = F.col("a.size") + F.col("b.size")
        hamming_distance = sum(
            F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(PARITY_WORDS)
        )
        return (100 + self._percent) * hamming_distance <= (
            100 - self._percent
        ) * total_size


def _pair_columns() -> list[Column]:
    id_cols = ("a.doc_id", "b.doc_id")
    total_size = F.col("a.size") + F.col("b.size")
    return [
        F.greatest(*id_cols).alias("high"),
        F.least(*id_cols).alias("low"),
        total_size.alias("sizes"),
    ]


def _relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each row's `component` with its merged component from `mapping`, if there is one."""
    joined = skew_join(
        df,
        mapping.select("node", "component").toDF("component", "merged"),
        ["component"],
        "left",
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
