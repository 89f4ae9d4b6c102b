"""Quality rules learned as a decision list, using only built-in DataFrame functions.

Sequential covering (Cohen, "Fast effective rule induction", 1995) grows a conjunction of threshold conditions on two
thirds of the labelled documents, prunes it on the remaining third, removes the covered examples and repeats. Each step
is a single aggregation over all labelled documents, and the list compiles to a single CASE expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatt.llm.corpus import WORD, text_or_empty
from fleetwatt.sources.scratch import materialize, release

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Thresholds are discretised to this many steps from 0 to 1, which bounds the rows collected per training step.
GRID_STEPS = 200

# The precision a rule must exceed on the held-out pruning set.
MIN_PRECISION = 0.5


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        meets_threshold = _grid_index(F.col(self.feature)) >= round(
            self.threshold * GRID_STEPS
        )
        return meets_threshold if self.above else ~meets_threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A rule rejects a document that matches all of its conditions."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the first matching rule as a string, or null if no rule matches the row."""
        case = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case = case.when(_covers(rule), " AND ".join(map(str, rule)))
        return case


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_pct: int = 50
) -> DataFrame:
    """Return each row's statistics and ``kept`` flag, applying two fixed rules and the rules learned from ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels are ignored, and conflicting labels
    resolve to bad. With no labels only the fixed rules apply. ``base_failed`` flags texts that are too short
    (including null and empty texts) or too repetitive. ``rule`` is the first learned rule that matches the text.
    Long texts are not truncated. Duplicate rows each get a result and each count as a training example; rows with a
    null id are unlabelled. Other columns are ignored, and empty input returns no rows.
    """
    ratio_features = _ratio_features()
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")
    )
    statistics = materialize(compute_text_statistics(docs)).withColumns(
        {**ratio_features, "base_failed": failed}
    )
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")).dropna()
    )
    model = learn_decision_list(
        statistics.filter(~F.col("base_failed")).join(doc_labels, "doc_id"),
        list(ratio_features),
    )
    return statistics.withColumn("rule", model.first_match()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
        "rule",
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text without a shuffle. All counts are 0 for a null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by trigrams that occur more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    max_rules: int = 12,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict the ``bad`` column of ``examples``, which also has ``doc_id`` and the feature columns.

    Features are ratios from 0 to 1; null is treated as 0. Training stops at the first rule that fails on the held-out
    pruning set. Ties between conditions are broken by the widest margin between examples.
    """
    in_grow_set = F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0
    examples = materialize(
        examples.select(*features, "bad", in_grow_set.alias("grows"))
    )
    model = DecisionList()
    while len(model.rules) < max_rules:
        uncovered = examples.filter(model.first_match().isNull())
        unpruned_rule = _grow_rule(uncovered.filter("grows"), features, max_conditions)
        if not (
            rule := unpruned_rule
            and _prune_rule(uncovered.filter("NOT grows"), unpruned_rule)
        ):
            break
        model = DecisionList((*model.rules, rule))
    release(examples)
    return model


def _ratio_features() -> dict[str, Column]:
    ratios = {
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "words_per_char": ("n_words", "word_chars"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
    }
    return {
        name: F.try_divide(numerator, denominator)
        for name, (numerator, denominator) in ratios.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting on hash and comparing adjacent entries."""
    n_ngrams = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, shift + 1, n_ngrams) for shift in range(REPEAT_WINDOW))
    )
    hashed = F.transform(
        ngrams,
        lambda ngram, i: F.struct(F.xxhash64(ngram).alias("hash"), i.alias("start")),
    )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def equals_neighbour(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, equals_neighbour)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    # Bind each array to a lambda argument so that it is evaluated once rather than once per element.
    return F.transform(
        F.transform(F.array(F.sort_array(hashed)), find_repeated_starts),
        count_covered_words,
    )[0]


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the condition with the highest information gain until the rule covers no good examples."""
    rule: Rule = ()
    feature_bins = F.posexplode(
        F.array(*(_grid_index(F.col(name)) for name in features))
    )
    while len(rule) < max_conditions:
        grouped = (
            examples.filter(_covers(rule))
            .select(feature_bins, "bad")
            .groupBy("pos", "col")
        )
        histograms = sorted(grouped.agg(F.count_if("bad"), F.count("*")).collect())
        candidates = [
            candidate
            for feature_index, histogram in groupby(histograms, itemgetter(0))
            for candidate in _candidate_splits(
                features[feature_index], [row[1:] for row in histogram]
            )
        ]
        gain, _, condition, is_pure = max(candidates, default=(0, 0, None, False))
        if gain <= 0:
            break
        rule += (condition,)
        if is_pure:
            break
    return rule


def _candidate_splits(
    feature: str, histogram: list[tuple[int, int, int]]
) -> Iterator[tuple[float, int, Condition, bool]]:
    """Yield ``(gain, margin, condition, is_pure)`` for both sides of each split between histogram bins."""
    all_bad, all_rows = (sum(entry[field] for entry in histogram) for field in (1, 2))
    bad_below = rows_below = 0
    for (bin_index, n_bad, n_rows), (next_bin_index, _, _) in pairwise(histogram):
        bad_below = bad_below + n_bad
        rows_below = rows_below + n_rows
        threshold = (bin_index + next_bin_index + 1) // 2 / GRID_STEPS
        for above, bad, rows in (
            (False, bad_below, rows_below),
            (True, all_bad - bad_below, all_rows - rows_below),
        ):
            if bad:
                gain = bad * math.log2(bad * all_rows / (rows * all_bad))
                yield gain, next_bin_index - bin_index, Condition(
                    feature, above, threshold
                ), bad == rows


def _prune_rule(examples: DataFrame, rule: Rule) -> Rule:
    """Return the shortest rule prefix with the fewest errors, or an empty rule if none exceeds ``MIN_PRECISION``."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    row_score = F.col("bad").cast("int") - MIN_PRECISION
    scores = examples.agg(
        *(F.sum(F.when(_covers(prefix), row_score)) for prefix in prefixes)
    ).first()
    best_score, prefix = max(
        zip((score or 0 for score in scores), prefixes, strict=True), key=itemgetter(0)
    )
    return prefix if best_score > 0 else ()


def _covers(rule: Rule) -> Column:
    return reduce(and_, (condition.holds() for condition in rule), F.lit(True))


def _grid_index(ratio: Column) -> Column:
    return F.floor(F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)) * GRID_STEPS)
