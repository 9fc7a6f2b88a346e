"""Quality scoring with an additive model of surface signals, whose lookup tables can be inspected and plotted."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from isotherm.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from isotherm.llm.documents import annotate
from isotherm.llm.labels import sample_labelled_texts
from isotherm.llm.signals import RATIOS, compute_signal_counts, share

# Feature names for the indices in a model term's `features`.
FEATURES = ("log_words", *RATIOS)


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_signal_counts(texts)
    return np.column_stack(
        [np.log1p(counts["n_words"]), *(share(counts, name) for name in RATIOS)]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_documents: int = 20_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a quality model on at most `max_documents` labelled ids.

    Features are extracted on the executors, so no text is collected to the driver. Null, conflicting and unmatched
    labels are ignored, and duplicate texts count once. With no labels, the model scores everything 0.5.
    """
    sample = sample_labelled_texts(docs, labels, label_column, max_documents)
    with_features = annotate(
        sample, lambda texts: [list(_extract_features(texts))], "features array<double>"
    )
    table = with_features.select("features", "label").toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    rows = np.column_stack([features, table["label"].to_numpy()])
    rows = rows[np.lexsort(rows.T)]
    return fit_additive_model(rows[:, :-1], rows[:, -1], boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability that the text is high quality, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts are scored with
    all-zero features.
    """
    return annotate(
        docs,
        lambda texts: [model.probability(_extract_features(texts))],
        "score double",
    )
