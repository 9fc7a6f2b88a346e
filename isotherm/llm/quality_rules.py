"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

Each rule rejects a text when a ratio, such as the symbol ratio, exceeds a cutoff. Cutoffs are calibrated per
stratum on all labelled documents using Learn then Test (Angelopoulos et al., 2021):

1. A quarter of the labelled documents is used to fit each rule's strictest cutoff: the one that best separates bad
   from good. Candidate levels interpolate between these cutoffs and cutoffs of 1, which reject nothing.
2. The rest form the holdout set. At each level, an exact binomial test checks whether the combined false rejection
   rate of all rules is below the allowed maximum.
3. Levels are tested in a fixed sequence from lenient to strict, with a Bonferroni correction across strata. Passing
   levels are therefore valid for all strata simultaneously, and the best-performing one is selected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from isotherm.llm.documents import (
    KEY_COLUMNS,
    annotate,
    join_results,
    broadcast_if_small,
    key_columns,
    scratch_tables,
)
from isotherm.llm.labels import clean_binary_labels
from isotherm.llm.signals import compute_signal_counts, share
from isotherm.llm.tasks import Columns, map_groups
from isotherm.runtime.workspace import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NUM_LEVELS = 64
_CUTOFF_STEPS = 1000


@dataclass(frozen=True)
class RiskControl:
    """With the given `confidence`, the `rules` reject at most `max_false_rejection` of each stratum's good documents.

    The guarantee covers documents that pass the base rules (`min_words` and `max_repeat_percent`) and assumes the
    labelled documents are a random sample. `rules` are keys of `signals.RATIOS`.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: tuple[str, ...] = (
        "symbols",
        "capitals",
        "digits",
        "exclamations",
        "duplicate_lines",
        "doubled_words",
    )
    min_words: int = 20
    max_repeat_percent: int = 30


@dataclass(frozen=True)
class QualityRuleResult:
    """The annotated `documents` and the certified `cutoffs` per stratum, including their holdout counts."""

    documents: DataFrame
    cutoffs: DataFrame


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial probability P(X <= successes)."""
    steps = np.arange(successes)
    log_ratios = np.log((trials - steps) / (steps + 1)) + math.log(
        probability / (1 - probability)
    )
    log_terms = trials * math.log1p(-probability) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return min(1.0, float(np.exp(np.logaddexp.reduce(log_terms))))


def select_certified_level(
    good: np.ndarray, bad: np.ndarray, max_risk: float, max_error: float
) -> int:
    """Select the best level that passes the binomial test on the holdout set.

    `good` and `bad` count documents by the first level that rejects them; the last bin counts those never rejected.
    The selected level maximises bad minus good rejections. Ties go to the middle level, to leave a margin from both
    classes. Level 0 rejects nothing and needs no test.
    """
    good_rejected = np.cumsum(good)[:-1]
    bad_rejected = np.cumsum(bad)[:-1]
    n_passed = 1
    while (
        n_passed < len(good_rejected)
        and binomial_cdf(good_rejected[n_passed], good.sum(), max_risk) <= max_error
    ):
        n_passed += 1
    gain = (bad_rejected - good_rejected)[:n_passed]
    best_levels = np.flatnonzero(gain == gain.max())
    return int(best_levels[len(best_levels) // 2]) if gain.max() > 0 else 0


def _cutoffs_at_level(level: Column) -> Column:
    """Interpolate each rule's cutoff at the given level. Steps get finer towards `strictest`."""
    slack = F.pow(1 - level / _NUM_LEVELS, 2)
    return transform("strictest", lambda strictest: slack + (1 - slack) * strictest)


def _violates_any_rule(cutoffs: Column) -> Column:
    return array_contains(
        zip_with("shares", cutoffs, lambda value, cutoff: value > cutoff), True
    )


def _find_strictest_cutoffs(train_df: DataFrame) -> DataFrame:
    """Find the lowest cutoff per stratum and rule that maximises bad minus good rejections, or 1 if none helps.

    Uses histograms to avoid collecting an entire stratum in one task.
    """
    ratios = train_df.select(
        "stratum", "label", posexplode("shares").alias("rule", "value")
    )
    cutoff = (ceil(col("value") * _CUTOFF_STEPS) / _CUTOFF_STEPS).alias("cutoff")
    histogram = ratios.groupBy("stratum", "rule", cutoff).agg(
        F.sum(1 - 2 * col("label")).alias("bad_less_good")
    )
    window = (
        Window.partitionBy("stratum", "rule")
        .orderBy(desc("cutoff"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gains = histogram.withColumn("gain", F.sum("bad_less_good").over(window))
    best_cutoff = min_by(
        "cutoff", when(col("gain") > 0, struct(-col("gain"), "cutoff"))
    )
    rule_cutoffs = gains.groupBy("stratum", "rule").agg(
        coalesce(best_cutoff, lit(1.0)).alias("cutoff")
    )
    ordered_cutoffs = sort_array(collect_list(struct("rule", "cutoff")))["cutoff"]
    return rule_cutoffs.groupBy("stratum").agg(ordered_cutoffs.alias("strictest"))


def _certify_cutoffs(
    holdout_df: DataFrame, strictest: DataFrame, control: RiskControl
) -> DataFrame:
    n_strata = strictest.count()
    max_error = (1 - control.confidence) / max(n_strata, 1)

    def certify_stratum(rows: list[tuple]) -> Iterator[tuple]:
        counts = np.zeros((2, _NUM_LEVELS + 2), np.int64)
        for _, label, level, count in rows:
            counts[label, level] = count
        bad, good = counts
        level = select_certified_level(
            good, bad, control.max_false_rejection, max_error
        )
        yield rows[0][0], level, good.sum(), good[: level + 1].sum(), bad.sum(), bad[
            : level + 1
        ].sum()

    levels = sequence(lit(0), lit(_NUM_LEVELS))
    levels_passed = size(
        F.filter(levels, lambda level: ~_violates_any_rule(_cutoffs_at_level(level)))
    )
    histogram = (
        holdout_df.join(broadcast_if_small(strictest, n_strata), "stratum")
        .groupBy(
            col("stratum").alias("group"),
            "stratum",
            "label",
            levels_passed.alias("level"),
        )
        .count()
    )
    schema = "stratum string, level int, n_good long, good_rejected long, n_bad long, bad_rejected long"
    selected_levels = map_groups(histogram, certify_stratum, schema).join(
        strictest, "stratum"
    )
    return selected_levels.withColumn("cutoffs", _cutoffs_at_level(col("level"))).drop(
        "strictest"
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    control: RiskControl = RiskControl(),
) -> QualityRuleResult:
    """Certify cutoffs on the labels (1 means good) and apply the rules to every document.

    Adds `COUNT_COLUMNS`, `base_failed` (too few words, or too many in repeated windows) and `kept`. Null and empty
    texts have all-zero counts and fail the base rules. A null stratum is treated as the empty string. If a stratum
    has too few labels to certify cutoffs, only the base rules apply. Null and conflicting labels are ignored, and
    duplicate texts and rows count once in calibration. A ratio equal to its cutoff passes.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        counts = compute_signal_counts(texts)
        ratios = np.column_stack([share(counts, rule) for rule in control.rules])
        return *(counts[name] for name in COUNT_COLUMNS), list(ratios)

    join_keys = [
        *key_columns(),
        coalesce(col(control.stratum).cast("string"), lit("")).alias("stratum"),
    ]
    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "shares array<double>"]
    )
    n_words = col("n_words")
    base_failed = (n_words < control.min_words) | (
        100 * col("n_repeat_words") > control.max_repeat_percent * n_words
    )

    with scratch_tables(docs.sparkSession, "quality-rules") as store:
        metrics = store(
            annotate(docs.select(*join_keys, "text"), compute_metrics, schema)
            .drop("text")
            .distinct()
        )
        metrics = metrics.withColumn("base_failed", base_failed)
        valid_labels = clean_binary_labels(labels, label_column).withColumnRenamed(
            "doc_id", "id"
        )
        labelled = (
            metrics.filter("NOT base_failed")
            .join(valid_labels, "id")
            .select("stratum", "digest", "label", "shares")
        )
        labelled = store(labelled.distinct())
        is_train = pmod("digest", lit(4)) == 0
        strictest = store(_find_strictest_cutoffs(labelled.filter(is_train)))
        certified = materialize(
            _certify_cutoffs(labelled.filter(~is_train), strictest, control)
        )

        cutoffs = broadcast_if_small(
            certified.select("stratum", "cutoffs"), certified.count()
        )
        rejected = col("base_failed") | coalesce(
            _violates_any_rule(col("cutoffs")), lit(False)
        )
        joined = metrics.join(cutoffs, "stratum", "left")
        results = materialize(
            joined.select(
                *KEY_COLUMNS,
                "stratum",
                *COUNT_COLUMNS,
                "base_failed",
                (~rejected).alias("kept"),
            )
        )
    return QualityRuleResult(join_results(docs, results, join_keys), certified)
