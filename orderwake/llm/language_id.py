"""Language identification using averaged subword embeddings (based on Joulin et al., 2017).

The byte n-grams of a text's words are hashed into an embedding table. The mean embedding is passed
through a linear layer and a softmax. Held-out passages are used to calibrate the probabilities and
set the confidence threshold below which a prediction is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from orderwake.llm.batches import make_text_udf, to_utf8_bytes
from orderwake.llm.frames import text_or_empty, with_struct_fields
from orderwake.llm.workspace import Workspace
from orderwake.operators.frames import with_columns_once
from orderwake.operators.joins import broadcast_if_small

UNDETERMINED = "und"

_BUCKET_BITS = 16
_MAX_DIMENSIONS = 16
_PASSAGE_CHARS = 200
_BLOCK_BYTES = 1 << 16
_MIN_UPDATES = 5_000
_MIN_CALIBRATION_PASSAGES = 20

# Treat non-letter ASCII characters as word separators.
_SEPARATORS_TO_SPACES = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)

_RESULT_SCHEMA = "struct<lang_pred: string, score: double, accepted: boolean>"
_ARROW_RESULT_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
)

# A lowercased passage and its language index.
_Example = tuple[bytes, int]


def subword_buckets(lowercase_text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the byte 2-, 3- and 4-grams of space-padded words, block by block."""
    padded = b" " + lowercase_text.translate(_SEPARATORS_TO_SPACES) + b"   "
    for start in range(0, len(padded) - 3, _BLOCK_BYTES):
        block = padded[start : start + _BLOCK_BYTES + 3]
        packed = np.ndarray(len(block) - 3, "<u4", block, strides=1).copy()
        is_letter = np.frombuffer(block, np.uint8) != ord(" ")
        first = is_letter[:-3]
        second = is_letter[1:-2]
        third = is_letter[2:-1]
        ngrams = [
            packed[first | second] & 0xFFFF,
            packed[second] & 0xFFFFFF,
            packed[second & third],
        ]
        yield np.concatenate(ngrams) * 0x9E3779B1 >> 32 - _BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Logits for n subwords are scaled by `sharpness * n ** growth`."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5

    def logits(self, lowercase_text: bytes) -> tuple[np.ndarray, int]:
        """Return the uncalibrated logits and subword count for the full text."""
        embedding_sum = np.zeros(len(self.output))
        count = 0
        for buckets in subword_buckets(lowercase_text):
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return embedding_sum / max(count, 1) @ self.output, count

    def probabilities(self, logits: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
        # Cap the length so confidence is not extrapolated beyond the calibration passages.
        length_scale = np.clip(counts, 1, 2 * _PASSAGE_CHARS) ** self.growth
        return _softmax(logits * (self.sharpness * length_scale)[..., None])

    def predict(self, lowercase_text: bytes) -> tuple[str, float, bool]:
        if not self.languages or not any(map(str.isalpha, lowercase_text.decode())):
            return UNDETERMINED, 0.0, False
        probs = self.probabilities(*self.logits(lowercase_text))
        score = float(probs.max())
        return self.languages[probs.argmax()], score, score >= self.min_score


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of each full `text` (`lang_pred`), its probability (`score`), and
    whether it meets the confidence threshold (`accepted`).

    All input rows are preserved. The result is "und" with score 0 if the text is null or has no
    letters, or if the model had no training examples. Ties are broken by language name. Duplicate rows
    get the same result, long texts are read in blocks, and added columns overwrite any of the same name.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text) for text in _to_lowercase_bytes(texts)],
            _ARROW_RESULT_TYPE,
        )

    return with_struct_fields(
        documents, make_text_udf(predict_batch, _RESULT_SCHEMA)(text_or_empty())
    )


def fit_language_model(
    labeled_df: DataFrame,
    max_passages: int = 10_000,
    epochs: int = 3,
    precision: float = 0.995,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on (`text`, `lang`) rows, ignoring rows where either is null.

    Up to `max_passages` 200-character passages are sampled by hash from anywhere in the texts, roughly
    balanced across languages. A 20% holdout set is used to calibrate the model and choose the lowest
    threshold at which accepted predictions reach `precision`. If the holdout would be too small, all
    passages are used for training and the model is left uncalibrated.
    """
    passages = _sample_passages(labeled_df, max_passages)
    languages, labels = np.unique(passages["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    examples = list(zip(_to_lowercase_bytes(passages["passage"]), labels))

    # Passages are shuffled with one per language first, so the training split covers every language.
    n_holdout = min(len(examples) // 5, len(examples) - len(languages))
    n_train = len(examples) - (
        n_holdout if n_holdout >= _MIN_CALIBRATION_PASSAGES else 0
    )
    model = _train(list(languages), examples[:n_train], epochs, rng)
    holdout = [
        (_sample_snippet(text, rng), label) for text, label in examples[n_train:]
    ]
    return _calibrate(model, holdout, precision) if holdout else model


def _to_lowercase_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return to_utf8_bytes(pc.utf8_lower(texts))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_passages(labeled_df: DataFrame, max_passages: int) -> pa.Table:
    """Sample distinct (`lang`, `passage`) rows deterministically, regardless of input partitioning."""
    texts = labeled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        "text",
        ceil(length("text") / _PASSAGE_CHARS).cast("int").alias("passages"),
    )
    with Workspace(labeled_df.sparkSession, "language_id") as workspace:
        language_totals = workspace.store(
            texts.groupBy("lang").agg(F.sum("passages").alias("total"))
        )
        language_quota = max_passages / max(language_totals.count(), 1)

        # The hash approximates the passage's rank in a random ordering within its language.
        sample_rank = pmod(xxhash64("text_hash", "number"), col("total"))
        start = (col("number") - 1) * _PASSAGE_CHARS + 1
        texts_with_totals = texts.join(broadcast_if_small(language_totals), "lang")
        sample = (
            with_columns_once(texts_with_totals, text_hash=xxhash64("text"))
            .withColumn("number", explode(sequence(lit(1), "passages")))
            .withColumn("place", sample_rank)
            .filter(col("place") < language_quota)
            .select(
                "place",
                "lang",
                substring("text", start, _PASSAGE_CHARS).alias("passage"),
            )
            .distinct()
            .orderBy("place", "lang", "passage")
            .limit(max_passages)
            .toArrow()
        )
    is_repeat_language = np.ones(len(sample), bool)
    is_repeat_language[np.unique(sample["lang"].to_numpy(), return_index=True)[1]] = (
        False
    )
    return sample.take(np.argsort(is_repeat_language, kind="stable"))


def _sample_snippet(passage: bytes, rng: np.random.Generator) -> bytes:
    """Sample a span of words from a passage, favoring short spans so the model also learns short texts."""
    words = passage.split() or [b""]
    count = min(len(words), int((2 * len(words)) ** rng.random()))
    start = rng.integers(len(words) - count + 1)
    return b" ".join(words[start : start + count])


def _train(
    languages: list[str],
    examples: list[_Example],
    epochs: int,
    rng: np.random.Generator,
) -> LanguageModel:
    """Train with SGD on cross-entropy loss, decaying the learning rate linearly to zero."""
    dimensions = min(len(languages), _MAX_DIMENSIONS)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions))
    output = np.linalg.qr(rng.normal(size=(len(languages), dimensions)))[0].T.copy()

    ngram_bags = []
    for passage, label in examples:
        for text in (passage, _sample_snippet(passage, rng)):
            buckets, counts = np.unique(next(subword_buckets(text)), return_counts=True)
            if len(buckets):
                ngram_bags.append((buckets, counts / counts.sum(), label))

    n_updates = max(epochs * len(ngram_bags), _MIN_UPDATES) if ngram_bags else 0
    order = np.resize(rng.permutation(len(ngram_bags)), n_updates)
    for bag_idx, lr in zip(order, np.linspace(0.5, 0, n_updates)):
        buckets, weights, label = ngram_bags[bag_idx]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        error = _softmax(mean @ output)
        error[label] -= 1
        # Normalize the update so the mean embedding's step size is independent of the subword count.
        embeddings[buckets] = vectors - weights[:, None] * (
            lr / (weights @ weights) * (output @ error)
        )
        output -= 0.001 * lr * mean[:, None] * error
    return LanguageModel(languages, embeddings.astype(np.float32), output)


def _calibrate(
    model: LanguageModel, examples: list[_Example], precision: float
) -> LanguageModel:
    """Return `model` with the temperature that minimizes log loss on `examples` and a rejection threshold."""
    logits, counts = map(np.array, zip(*(model.logits(text) for text, _ in examples)))
    labels = np.array([label for _, label in examples])

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-9).mean()

    grid = product(np.geomspace(0.02, 4, 24).tolist(), (0.0, 0.25, 0.5, 0.75, 1.0))
    model = min((replace(model, sharpness=s, growth=g) for s, g in grid), key=log_loss)

    probs = model.probabilities(logits, counts)
    confidence_order = np.argsort(-probs.max(axis=1))
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[confidence_order])
    valid_cutoffs = np.flatnonzero(
        cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    )
    threshold = (
        probs[confidence_order[valid_cutoffs[-1]]].max() if len(valid_cutoffs) else 1.0
    )
    return replace(model, min_score=max(float(threshold), model.min_score))
