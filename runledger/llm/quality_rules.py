"""Quality rules with adaptive thresholds per language and source. All computation stays in the JVM.

Typical word lengths and symbol ratios vary by language and source, so no fixed cutoff suits them all.
Mergeable quantile sketches estimate the quartiles of every signal per group. A document is rejected
if a signal lies far outside the interquartile range, so a group without outliers loses no documents.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.distributed.joins import broadcast_if_small, skew_join
from runledger.llm.corpus import WORD_PATTERN, repartition_if_small
from runledger.session import materialize_to_parquet

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

_SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class QualityRule:
    """A quality signal (the ratio of two metrics) and the settings that derive thresholds from its quartiles.

    Attributes:
        least_spread: Lower bound on the interquartile range (IQR). Many signals are 0 in most
            documents, and a single symbol should not make a document an outlier.
        two_sided: Whether low values fail as well as high ones.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return F.try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.4, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.05),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.05),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and these counts over each row's full text, treating null as empty.

    - `n_words` and `word_chars`: words, and the code points in them
    - `n_symbols` and `n_capitals`: the characters `#*$%&|<>`, and uppercase letters
    - `n_lines` and `n_dup_lines`: lines containing a word, and those that duplicate an earlier one
    - `n_repeat_words`: words covered by 5-grams that occur more than once in the text
    """
    texts = repartition_if_small(
        docs.select(
            "doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")
        )
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
    }
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        *(n.cast("bigint").alias(name) for name, n in counts.items()),
    )


def fit_thresholds(
    metrics: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    prior_documents: int = 15,
) -> DataFrame:
    """Return `lang`, `source` and the `low` and `high` thresholds of each rule.

    Thresholds lie `iqr_multiplier` IQRs beyond the quartiles of the documents that pass the base rules.
    To stabilise small groups, quartiles are shrunk towards those of the language: a group of n documents
    weights its own by n^2 / (n^2 + `prior_documents`^2) and its language's by the remainder. A null
    language or source is treated as a regular grouping value.
    """
    sketches = [
        F.percentile_approx(rule.signal(), [0.25, 0.75], _SKETCH_ACCURACY).alias(
            rule.name
        )
        for rule in rules
    ]
    valid = metrics.where(~_fails_base_rules()).withColumn("language", F.struct("lang"))
    group_stats = valid.groupBy("language", "source").agg(
        F.count("*").alias("n"), F.struct(*sketches).alias("own")
    )
    lang_stats = valid.groupBy("language").agg(F.struct(*sketches).alias("shared"))
    weight = F.col("n") ** 2 / (F.col("n") ** 2 + prior_documents**2)

    def build_bounds(rule: QualityRule) -> Column:
        group_quartiles = F.col("own")[rule.name]
        lang_quartiles = F.col("shared")[rule.name]
        q1, q3 = (
            weight * group_quartiles[i] + (1 - weight) * lang_quartiles[i]
            for i in (0, 1)
        )
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    return skew_join(group_stats, lang_stats, ["language"]).select(
        "language.lang", "source", *map(build_bounds, rules)
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add `base_failed`, `kept` and the names of the `failed_rules` to `metrics`.

    A text fails the base rules if it has fewer than ten words or more than 20% of them are repeated.
    Thresholds are inclusive, and all values pass in a group that has no thresholds.
    """
    join_key = F.struct("lang", "source").alias("group")
    limits = thresholds.select(
        join_key, F.struct(*(rule.name for rule in rules)).alias("limits")
    )
    failures = [
        F.when(
            ~rule.signal().between(
                *(F.col("limits")[rule.name][bound] for bound in ("low", "high"))
            ),
            rule.name,
        )
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*failures))
    return skew_join(metrics.select("*", join_key), limits, ["group"], "left").select(
        *metrics.columns,
        _fails_base_rules().alias("base_failed"),
        (~_fails_base_rules() & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Compute metrics for `docs` once, fit thresholds, and return each row's metrics and rule results.

    All rows are included, even duplicates and rows with a null id.
    """
    metrics = materialize_to_parquet(compute_text_metrics(docs))
    return apply_thresholds(metrics, fit_thresholds(metrics, rules), rules)


def filter_by_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Drop every row whose `doc_id` is null or was rejected, preserving all columns of `docs`."""
    rejected_ids = evaluate_quality(docs, rules).where(~F.col("kept")).select("doc_id")
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    return docs_with_id.join(broadcast_if_small(rejected_ids), "doc_id", "left_anti")


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash pre-check skips the sort for most texts."""
    ngram_count = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), ngram_count - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_repeats(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(entries, i - 1)["window"], F.get(entries, i + 1)["window"]
            )

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered(positions: Column) -> Column:
        new_words = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_words, F.lit(0), lambda acc, x: acc + x)

    all_distinct = (
        F.size(
            F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*get_ngram(i))))
        )
        == ngram_count
    )
    exact = _evaluate_once(
        _evaluate_once(F.sort_array(F.transform(starts, to_entry)), find_repeats),
        count_covered,
    )
    return F.when(ngram_count < 2, 0).when(all_distinct, 0).otherwise(exact)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if `func` references it for every array element."""
    return F.transform(F.array(value), func)[0]
