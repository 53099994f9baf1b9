"""Document quality scoring from pairwise preferences using a Bradley-Terry model.

A text's *strength* is a linear function of its features. The probability that one text is preferred
to another is the sigmoid of their difference in strength. Training needs only pairwise comparisons,
which raters provide more consistently than absolute ratings.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    percentile,
    xxhash64,
)

from orderwake.llm.batches import (
    GOLDEN_GAMMA,
    TextBuffer,
    WordSpans,
    make_text_udf,
    to_utf8_bytes,
)
from orderwake.llm.frames import (
    text_digest,
    text_or_empty,
    with_struct_fields,
    with_lookup_fields,
)
from orderwake.llm.workspace import Workspace

# Byte classes whose relative frequencies are features: uppercase letters, digits, sentence
# punctuation, emphasis, symbols, brackets and quotes, newlines, and non-ASCII bytes.
_BYTE_KINDS = (
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@\\^_|~",
    b"\"'()[]{}`",
    b"\n",
    range(0x80, 0x100),
)
_KIND_OF_BYTE = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_KINDS], float
)
_N_FEATURES = 2 * (len(_BYTE_KINDS) + 9)

# Round strengths to this precision for ranking, to keep the exact percentile's state small.
_DECIMALS = 3


@dataclass(frozen=True)
class QualityModel:
    """Linear model with strength `features @ weights + bias`, where 0 is a 50% win probability."""

    weights: np.ndarray
    bias: float

    def strengths(self, texts: pa.Array) -> np.ndarray:
        return extract_text_features(texts) @ self.weights + self.bias


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return byte, word and repetition ratios for each full text, plus their square roots."""
    contents = to_utf8_bytes(texts)
    words = WordSpans(TextBuffer(contents))
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def count_adjacent_duplicates(values: np.ndarray) -> int:
        return np.count_nonzero(values[1:] == values[:-1])

    rows = []
    for content, (start, stop) in zip(contents, pairwise(words.bounds.tolist())):
        word_hashes = hashes[start:stop]
        word_lengths = lengths[start:stop]
        n_words = max(stop - start, 1)
        lines = [line for line in content.split(b"\n") if line]
        class_counts = _KIND_OF_BYTE @ np.bincount(
            np.frombuffer(content, np.uint8), minlength=256
        )
        rows.append(
            [
                *(class_counts / max(len(content), 1)),
                1 / n_words,
                n_words / (n_words + 200),
                len(word_hashes) / max(len(content), 1),
                np.count_nonzero(word_lengths <= 3) / n_words,
                np.count_nonzero(word_lengths > 20) / n_words,
                count_adjacent_duplicates(word_hashes) / n_words,
                count_adjacent_duplicates(np.sort(word_hashes)) / n_words,
                count_adjacent_duplicates(
                    np.sort(word_hashes[:-1] * GOLDEN_GAMMA + word_hashes[1:])
                )
                / n_words,
                (len(lines) - len(set(lines))) / max(len(lines), 1),
            ]
        )
    return np.hstack([rows, np.sqrt(rows)])


def preferences_from_labels(
    labels: DataFrame, max_labels: int = 20_000, partners: int = 4
) -> DataFrame:
    """Build `doc_id` pairs where the `winner` has `quality` 1 and the `loser` has `quality` 0.

    Samples up to `max_labels` distinct labels by hash and pairs each with at least `partners`
    documents of the opposite class. Null IDs and other quality values are ignored. Returns no
    pairs if only one class is present.
    """
    valid = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select(
        "doc_id", "quality"
    )
    sample = (
        valid.distinct()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_labels)
        .collect()
    )
    positives, negatives = (
        [row.doc_id for row in sample if row.quality == label] for label in (1, 0)
    )
    pairs = {
        (positives[i % len(positives)], negatives[(i + shift) % len(negatives)])
        for i in range(
            max(len(positives), len(negatives)) if positives and negatives else 0
        )
        for shift in range(partners)
    }
    pair_table = pa.table(
        [[pair[side] for pair in sorted(pairs)] for side in (0, 1)],
        names=["winner", "loser"],
    )
    id_type = labels.schema["doc_id"].dataType.simpleString()
    return labels.sparkSession.createDataFrame(
        pair_table, f"winner {id_type}, loser {id_type}"
    )


def fit_quality_model(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    ridge: float = 1.0,
) -> QualityModel:
    """Fit a model to `preferences` (`winner`, `loser`) between documents (`doc_id`, `text`).

    Minimizes the logistic loss on feature differences over up to `max_pairs` pairs, sampled by
    hash. Strengths are then calibrated with Platt scaling, which preserves their order, so that
    their sigmoid is the probability that a document wins most of its comparisons.

    Pairs with an unknown or null ID are ignored. If several texts share an ID, the
    lexicographically greatest is used. With no pairs, every text has strength 0.
    """
    non_null_pairs = preferences.select("winner", "loser").dropna()
    pairs = non_null_pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs)
    compared_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    features_udf = make_text_udf(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    examples = (
        documents.join(broadcast(compared_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(text_or_empty()).alias("text"))
        .select("doc_id", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    id_to_row = {
        doc_id: row for row, doc_id in enumerate(examples["doc_id"].to_pylist())
    }
    comparisons = [
        [id_to_row[doc_id] for doc_id in pair]
        for pair in pairs.collect()
        if id_to_row.keys() >= {*pair}
    ]
    if not comparisons:
        return QualityModel(np.zeros(_N_FEATURES), 0.0)

    features = np.stack(examples["features"].to_numpy())
    winners, losers = np.array(comparisons).T
    feature_scale = features.std(axis=0) + 0.01
    differences = (features[winners] - features[losers]) / feature_scale
    weights = (
        _fit_logistic_regression(differences, np.ones(len(comparisons)), ridge)
        / feature_scale
    )

    wins, losses = (
        np.bincount(side, minlength=len(features)) for side in (winners, losers)
    )
    has_majority = wins != losses
    scale, bias = _fit_platt_scaling(
        features[has_majority] @ weights, (wins > losses)[has_majority]
    )
    return QualityModel(scale * weights, bias)


def _fit_platt_scaling(
    strengths: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, using smoothed targets to keep the fit finite for separable classes."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([strengths, np.ones(len(strengths))])
    scale, bias = _fit_logistic_regression(inputs, targets, ridge=1e-3)
    return max(float(scale), 1e-3), float(bias)


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimize L2-regularized logistic loss using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge * weights @ weights / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(100):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - targets) + ridge * weights
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-9:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def rank_by_quality(
    documents: DataFrame, model: QualityModel, drop_share: float
) -> DataFrame:
    """Score each `text` and flag rows at or above the `drop_share` quantile as `kept`.

    Adds `strength`, `score` (its sigmoid) and `kept`. All rows are returned, and ties at the
    quantile are all kept. Null text is scored as empty, and long texts are not truncated. Duplicate
    rows each count toward the quantile. Existing columns with the added names are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        strengths = model.strengths(texts)
        return pa.StructArray.from_arrays(
            [strengths, _sigmoid(strengths)], ["strength", "score"]
        )

    score_udf = make_text_udf(score_batch, "struct<strength: double, score: double>")
    scored = with_struct_fields(
        documents.select(text_digest().alias("digest"), "text"), score_udf("text")
    )
    text_scores = scored.groupBy("digest").agg(
        F.max("strength").alias("strength"),
        F.max("score").alias("score"),
        count("*").alias("n"),
    )
    with Workspace(documents.sparkSession, "quality_ranking") as work:
        text_scores = work.store(text_scores, keep=True)
    threshold = text_scores.agg(
        percentile(F.round("strength", _DECIMALS), drop_share, col("n"))
    ).first()

    return with_lookup_fields(
        documents,
        text_digest(),
        text_scores.drop("n").withColumn(
            "kept", F.round("strength", _DECIMALS) >= lit(threshold[0])
        ),
        lambda fields: fields,
    )
