"""Clause-level toxicity scoring with a weighted pattern grammar and an insult lexicon learned from labels.

The grammar (see `grammar`) distinguishes targeted insults from negated or quoted ones, and detects threats. Insults
vary by corpus and language, so the words and stems in the lexicon are learned, along with their severities.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    log,
    sort_array,
    struct,
    xxhash64,
)

from isotherm.llm.documents import Materializer, annotate, scratch_tables
from isotherm.llm.grammar import ENGLISH_CUES, Token, Transducer, clause_grammar
from isotherm.llm.labels import get_labelled_texts, logistic
from isotherm.llm.tasks import Columns, map_slices, sum_vectors
from isotherm.llm.words import Words, normalise_texts

# Seed lexicon of common English insults. The training labels can override these.
ENGLISH_INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
)

_STEM_LENGTHS = range(3, 9)
_COUNTING_SLICE_BYTES = 4 << 20
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-9

# A candidate pattern must be this many times as frequent in toxic texts as in clean ones, and statistically significant.
# Occurrences are capped per text to limit the influence of repetitive texts.
_MIN_ODDS_RATIO = 5.0
_MIN_LOG_LIKELIHOOD_RATIO = 12.0
_USES_PER_TEXT = 5

# Priors: the probability that one known insult makes a text toxic, the prior's strength as a pseudo-count, and the
# calibration coefficients for the log-odds of toxicity (intercept, log(1 + evidence) and log(1 + words)).
_KNOWN_INSULT_PRIOR = 0.8
_PRIOR_OCCURRENCES = 2.0
_PRIOR_CALIBRATION = (-4.0, 7.0, 0.0)


def _extract_patterns(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (vocabulary indices, patterns) for whole words, then for each stem length as a proper prefix plus "+"."""
    vocabulary = vocabulary.cast(pa.string())
    yield np.arange(len(vocabulary)), vocabulary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    for length in _STEM_LENGTHS:
        vocab_idx = np.flatnonzero(lengths > length)
        yield vocab_idx, pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary.take(vocab_idx), 0, length), "+", ""
        )


def _lookup(keys: pa.Array, mapping: Mapping[str, float], default: float) -> np.ndarray:
    indices = (
        pc.index_in(keys, pa.array(list(mapping), keys.type)).fill_null(-1).to_numpy()
    )
    return np.array([*mapping.values(), default])[indices]


def _dictionary_encode(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct strings and each input string's index into it."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _calibration_inputs(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier based on an insult lexicon and a clause grammar.

    `insults` maps lowercase words and "+"-suffixed stems to severities. `cues` maps token classes to their words.
    """

    insults: Mapping[str, float]
    cues: Mapping[Token, str] = field(default_factory=lambda: ENGLISH_CUES)
    calibration: Sequence[float] = _PRIOR_CALIBRATION
    grammar: Transducer = field(default_factory=clause_grammar, repr=False)

    def read_clauses(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the total clause score, matched clause count and word count for each text."""
        words = Words(normalise_texts(texts))
        vocabulary, word_codes = _dictionary_encode(words.strings())
        severities = np.zeros(len(vocabulary))
        for vocab_idx, patterns in _extract_patterns(vocabulary):
            severities[vocab_idx] += _lookup(patterns, self.insults, 0.0)
        token_by_word = {
            word: token for token, cues in self.cues.items() for word in cues.split()
        }
        tokens = _lookup(vocabulary, token_by_word, Token.OTHER)
        tokens[(tokens == Token.OTHER) & (severities > 0)] = Token.INSULT
        severities[tokens != Token.INSULT] = 1.0

        # Skip clauses with no INSULT or VIOLENCE token, since every grammar path without one has zero weight.
        trigger_idx = np.flatnonzero(
            np.isin(tokens, (Token.INSULT, Token.VIOLENCE))[word_codes]
        )
        clause_bounds = words.line_bounds()
        evidence = np.zeros(len(texts))
        n_matched = np.zeros(len(texts), np.int64)
        for next_clause_idx in np.unique(
            np.searchsorted(clause_bounds, trigger_idx, side="right")
        ):
            start = clause_bounds[next_clause_idx - 1]
            clause = word_codes[start : clause_bounds[next_clause_idx]]
            score = self.grammar.score(
                tokens[clause].tolist(), severities[clause].tolist()
            )
            evidence[words.owners[start]] += score
            n_matched[words.owners[start]] += score > 0
        return evidence, n_matched, words.counts

    def score(self, texts: pa.Array) -> Columns:
        evidence, n_matched, n_words = self.read_clauses(texts)
        return (
            logistic(_calibration_inputs(evidence, n_words) @ self.calibration),
            n_matched,
        )


def _count_pattern_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each pattern type, yield the distinct patterns and a sparse matrix as (text index, pattern index, count)."""
    words = Words(normalise_texts(texts))
    vocabulary, word_codes = _dictionary_encode(words.strings())
    for vocab_idx, patterns in _extract_patterns(vocabulary):
        distinct_patterns, pattern_codes = _dictionary_encode(patterns)
        pattern_by_word = np.full(len(vocabulary), -1)
        pattern_by_word[vocab_idx] = pattern_codes
        pattern_idx = pattern_by_word[word_codes]
        packed_keys, counts = np.unique(
            (words.owners << 32 | pattern_idx)[pattern_idx >= 0], return_counts=True
        )
        yield distinct_patterns, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _select_candidate_patterns(
    labelled_df: DataFrame, toxic_rate: float, max_patterns: int
) -> list[str]:
    """Return the top patterns over-represented in toxic texts, ranked by log-likelihood ratio."""

    def count_by_label(batch: pa.RecordBatch) -> Iterator[Columns]:
        for patterns, text_idx, pattern_idx, counts in _count_pattern_occurrences(
            batch["text"]
        ):
            capped = np.minimum(counts, _USES_PER_TEXT)
            is_toxic = batch["label"].to_numpy()[text_idx]
            yield patterns, np.bincount(pattern_idx, capped * is_toxic), np.bincount(
                pattern_idx, capped * (1 - is_toxic)
            )

    counts_df = map_slices(
        labelled_df,
        count_by_label,
        "pattern string, toxic double, clean double",
        _COUNTING_SLICE_BYTES,
    )
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = toxic * log(toxic / (toxic + clean) / toxic_rate) + coalesce(
        clean * log(clean / (toxic + clean) / (1 - toxic_rate)), lit(0.0)
    )
    candidates_df = (
        counts_df.groupBy("pattern")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(toxic / toxic_rate >= _MIN_ODDS_RATIO * clean / (1 - toxic_rate))
        .filter(
            (toxic > _USES_PER_TEXT)
            & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
        .orderBy(log_likelihood_ratio.desc(), "pattern")
        .limit(max_patterns)
    )
    return [row.pattern for row in candidates_df.collect()]


def _compute_expected_counts(
    chance: np.ndarray, unexplained: float, batch: pa.RecordBatch
) -> np.ndarray:
    """Run the noisy-OR E-step on a batch of toxic texts.

    `chance` holds each pattern's activation probability and `unexplained` is the leak probability. Returns the
    expected activations per pattern, followed by the expected number of texts not attributed to the leak.
    """
    example_idx = pc.list_parent_indices(batch["matches"]).to_numpy()
    pattern_ids, counts = (
        column.to_numpy() for column in pc.list_flatten(batch["matches"]).flatten()
    )
    severity = np.bincount(example_idx, -counts * np.log1p(-chance)[pattern_ids])
    toxic_prob = 1 - (1 - unexplained) * np.exp(-severity)
    expected_counts = np.bincount(
        pattern_ids, counts * chance[pattern_ids] / toxic_prob[example_idx], len(chance)
    )
    return np.append(expected_counts, np.sum(1 - unexplained / toxic_prob))


def _fit_severities(
    labelled_df: DataFrame,
    priors: dict[str, float],
    n_toxic: int,
    n_texts: int,
    checkpoint: Materializer,
) -> dict[str, float]:
    """Fit pattern severities with a noisy-OR model, using expectation-maximisation (EM).

    Each occurrence of a pattern makes its text toxic with probability p. For a word that only co-occurs with insults
    and explains no additional texts, p decays to zero. Severity is -log(1 - p), so severities are additive. Each
    iteration is one distributed pass over the pattern matches of all toxic texts.
    """
    id_by_pattern = {pattern: idx for idx, pattern in enumerate(priors)}
    n_patterns = len(priors)

    def find_matches(batch: pa.RecordBatch) -> Iterator[Columns]:
        for patterns, text_idx, pattern_idx, counts in _count_pattern_occurrences(
            batch["text"]
        ):
            pattern_ids = _lookup(patterns, id_by_pattern, -1)[pattern_idx]
            hits = pattern_ids >= 0
            yield batch["example"].take(text_idx[hits]), batch["label"].take(
                text_idx[hits]
            ), pattern_ids[hits], counts[hits]

    examples_df = labelled_df.withColumn("example", xxhash64("text", "label"))
    matches_df = checkpoint(
        map_slices(
            examples_df,
            find_matches,
            "example long, label int, pattern long, count long",
        )
    )
    occurrences = sum_vectors(
        matches_df,
        lambda batch: np.bincount(batch["pattern"], batch["count"], n_patterns),
        n_patterns,
    )
    toxic_df = matches_df.filter("label = 1").groupBy("example")
    toxic_df = toxic_df.agg(
        sort_array(collect_list(struct("pattern", "count"))).alias("matches")
    )
    toxic_df = checkpoint(toxic_df.sortWithinPartitions("example").select("matches"))

    prior_probs = np.array(list(priors.values()))
    pattern_probs, leak_prob = np.maximum(prior_probs, 0.1), 0.01
    for _ in range(_MAX_ITERATIONS):
        sums = sum_vectors(
            toxic_df,
            partial(_compute_expected_counts, pattern_probs, leak_prob),
            n_patterns + 1,
        )
        expected_counts, n_explained = sums[:-1], sums[-1]
        pattern_probs = (expected_counts + _PRIOR_OCCURRENCES * prior_probs) / (
            occurrences + _PRIOR_OCCURRENCES
        )
        leak_prob = (n_toxic - n_explained + 1) / (n_texts + 2)
    return {
        pattern: float(-np.log1p(-prob))
        for pattern, prob in zip(priors, pattern_probs)
        if prob >= 0.01
    }


def _newton_system(weights: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return the flattened negative Hessian of the log-likelihood, then its gradient. Rows are weighted by `count`."""
    evidence, n_words, labels, counts = (
        batch[name].to_numpy() for name in ("evidence", "n_words", "label", "count")
    )
    features = _calibration_inputs(evidence, n_words)
    predicted = logistic(features @ weights)
    neg_hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
    return np.append(neg_hessian, features.T @ (counts * (labels - predicted)))


def _calibrate(
    labelled_df: DataFrame, model: ToxicityModel, checkpoint: Materializer
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method, with L2 regularisation towards the prior calibration."""
    scored_df = annotate(
        labelled_df, model.read_clauses, "evidence double, matched long, n_words long"
    )
    outcomes_df = checkpoint(scored_df.groupBy("evidence", "n_words", "label").count())
    prior = np.array(_PRIOR_CALIBRATION)
    n_weights = len(_PRIOR_CALIBRATION)
    weights = np.zeros(n_weights)
    for _ in range(_MAX_ITERATIONS):
        system = sum_vectors(
            outcomes_df, partial(_newton_system, weights), (n_weights + 1) * n_weights
        ).reshape(-1, n_weights)
        step = np.linalg.solve(
            system[:-1] + np.eye(n_weights), system[-1] - (weights - prior)
        )
        weights += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return tuple(weights.round(6).tolist())


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "toxic",
    *,
    known_insults: Sequence[str] = ENGLISH_INSULTS,
    cues: Mapping[Token, str] = ENGLISH_CUES,
    max_patterns: int = 4096,
) -> ToxicityModel:
    """Learn up to `max_patterns` insult patterns and the score calibration from all labelled documents.

    Null, conflicting and unmatched labels are ignored, and texts are deduplicated. With no labels, the model uses
    only `known_insults` and the grammar. Only model-sized aggregates are collected to the driver.
    """
    with scratch_tables(docs_df.sparkSession, "toxicity") as checkpoint:
        labelled_df = get_labelled_texts(docs_df, labels_df, label_column, checkpoint)
        n_toxic, n_texts = labelled_df.agg(
            count_if(col("label") == 1), count("*")
        ).first()
        candidates = (
            _select_candidate_patterns(labelled_df, n_toxic / n_texts, max_patterns)
            if 0 < n_toxic < n_texts
            else []
        )
        priors = dict.fromkeys(candidates, 0.0) | dict.fromkeys(
            known_insults, _KNOWN_INSULT_PRIOR
        )
        model = ToxicityModel(
            _fit_severities(labelled_df, priors, n_toxic, n_texts, checkpoint), cues
        )
        return replace(model, calibration=_calibrate(labelled_df, model, checkpoint))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `n_matched_clauses`.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts get the low
    baseline score of a text with no matches.
    """
    return annotate(docs_df, model.score, "score double, n_matched_clauses long")
