"""Language identification using a byte-level recurrent network with per-document mean pooling."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, length, substring, when, xxhash64

from reelmart.llm.common.arrays import (
    unpack_binary_column,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from reelmart.llm.common.tasks import (
    Columns,
    select_document_bytes,
    create_local_dataframe,
    map_batches,
    split_batches,
    text_to_bytes,
    apply_text_udf,
)
from reelmart.llm.common.training import Adam, sample_balanced
from reelmart.llm.quality.gru import PAD, ByteTagger

UNDETERMINED = "und"
MIN_SCORE = 0.5

# Texts are split into consecutive windows of this many bytes, each processed bidirectionally.
WINDOW = 64
WINDOWS_PER_BATCH = 2048

# The default hidden size per direction is two units per language, clamped to this range.
MIN_HIDDEN, MAX_HIDDEN = 8, 64

MAX_EXAMPLES = 10_000
TRAINING_STEPS = 250
TRAINING_BATCH_SIZE = 48
LEARNING_RATE = 0.03

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over `languages`. Without training data, its only class is `und`."""

    languages: tuple[str, ...]
    network: ByteTagger

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        data, offsets = unpack_binary_column(texts, np.uint8)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, symbols in _iter_text_windows(data, offsets):
            np.add.at(
                totals, text_indices, self.network.probabilities(symbols).sum(axis=1).T
            )
        return np.minimum(totals / np.maximum(np.diff(offsets), 1)[:, None], 1)

    def spans(self, texts: pa.Array) -> Columns:
        """Return the text index, start, length and class of each run of bytes with the same label."""
        data, offsets = unpack_binary_column(texts, np.uint8)
        labels = [
            self.network.probabilities(symbols).argmax(axis=0).T[symbols.T != PAD]
            for _, symbols in _iter_text_windows(data, offsets)
        ]
        labels = np.concatenate([np.empty(0, int), *labels])
        bounds = np.union1d(run_starts(labels), offsets)
        text_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        return (
            text_indices,
            bounds[:-1] - offsets[text_indices],
            np.diff(bounds),
            labels[bounds[:-1]],
        )


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    hidden_size: int | None = None,
    steps: int = TRAINING_STEPS,
) -> LanguageModel:
    """Train a model to predict `lang` from at most `max_examples` documents.

    Training windows are sampled at random offsets, and only those windows are collected to the
    driver. Rows with a null `lang` or no letters are ignored. Languages are sampled uniformly to
    offset class imbalance. The result does not depend on row order or partitioning.
    """
    labeled_df = docs.where(col("lang").isNotNull() & _has_letter()).select(
        "doc_id",
        col("lang").cast("string"),
        _key(),
        length(text_to_bytes()).alias("length"),
    )
    sample_df = sample_balanced(labeled_df, "lang", max_examples)
    examples = sample_df.toArrow().sort_by(
        [("lang", "ascending"), ("key", "ascending")]
    )
    languages, class_counts = np.unique(examples["lang"].to_numpy(), return_counts=True)
    hidden_size = hidden_size or min(max(2 * len(languages), MIN_HIDDEN), MAX_HIDDEN)
    network = ByteTagger.random(hidden_size, max(len(languages), 1))
    if len(languages) > 1:
        optimizer = Adam(network.parameters, LEARNING_RATE, steps)
        rng = np.random.default_rng(0)
        classes = rng.integers(len(class_counts), size=steps * TRAINING_BATCH_SIZE)
        samples = examples.take(
            lengths_to_offsets(class_counts)[classes]
            + rng.integers(class_counts[classes])
        )
        windows = _sample_windows(docs, samples, classes, rng)
        for batch in windows.to_batches(TRAINING_BATCH_SIZE):
            optimizer.step(network.gradients(*_build_training_batch(batch, rng)))
    return LanguageModel(tuple(languages) or (UNDETERMINED,), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred` and `score`.

    `score` is the predicted language's mean probability over the whole text. Null texts and texts
    without letters get `und` with score 0. Ties go to the language that sorts first. Duplicate rows
    and null ids are processed normally; an empty input returns no rows.
    """
    predictions_df = docs.select(
        "doc_id", _has_letter().alias("ok"), _predict_language(docs, model).alias("it")
    )
    return predictions_df.select(
        "doc_id",
        when(col("ok"), col("it.language")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("ok"), col("it.score")).otherwise(0.0).alias("score"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows that contain a letter and are classified as one of `languages` with at least `min_score`.

    If `languages` is None, any language is allowed. Preserves all columns and requires no shuffle.
    A model with fewer than two languages always predicts with full confidence, so it rejects only
    texts without letters.
    """
    prediction = _predict_language(docs, model)
    is_allowed = prediction["language"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.where(_has_letter() & is_allowed & (prediction["score"] >= min_score))


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Segment texts by language, returning `doc_id`, `start` and `length` in UTF-8 bytes, and `lang`.

    The spans of a text cover it without gaps. Null and empty texts produce no spans.
    """

    def predict_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            text_indices, starts, lengths, classes = model.spans(batch["text"])
            languages = pa.array(model.languages).take(classes)
            yield batch["doc_id"].take(text_indices), starts, lengths, languages

    schema = "doc_id long, start long, length long, lang string"
    return map_batches(select_document_bytes(docs), predict_spans, schema)


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _key() -> Column:
    """Build a join key that identifies a sampled text even if its id is null or duplicated."""
    return xxhash64("doc_id", text_to_bytes()).alias("key")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> Columns:
        probabilities = model.pooled(texts)
        return pa.array(model.languages).take(
            probabilities.argmax(axis=1)
        ), probabilities.max(axis=1)

    return apply_text_udf(docs.sparkSession, predict, "language string, score double")


def _encode_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode each window as a column of lowercased bytes, padded to length `WINDOW`."""
    positions = starts + np.arange(WINDOW)[:, None]
    return np.where(
        positions < ends, _LOWERCASE_TABLE.take(data.take(positions, mode="clip")), PAD
    )


def _iter_text_windows(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all windows of all texts in order, as batches of (text indices, encoded windows)."""
    window_counts = -(-np.diff(offsets) // WINDOW)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW
    for batch_start in range(0, len(text_indices), WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
        yield text_indices[batch], _encode_windows(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )


def _sample_windows(
    docs: DataFrame, samples: pa.Table, classes: np.ndarray, rng: np.random.Generator
) -> pa.Table:
    """Return each sample's `label` and a random window of its `text`, preserving sample order."""
    starts = rng.integers(np.maximum(samples["length"].to_numpy() - WINDOW + 1, 1))
    columns = [np.arange(len(samples)), classes, samples["key"], starts]
    positions_df = create_local_dataframe(
        docs.sparkSession, columns, "turn long, label long, key long, start int"
    )
    joined_df = docs.select(_key(), text_to_bytes().alias("text")).join(
        broadcast(positions_df), "key"
    )
    window = substring("text", col("start") + 1, WINDOW).alias("text")
    windows_df = joined_df.select("turn", "label", window).distinct()
    return windows_df.toArrow().sort_by("turn").combine_chunks()


def _build_training_batch(
    windows: pa.RecordBatch, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded windows and per-byte labels for one training step.

    For data augmentation, some windows are truncated to simulate the end of a text, and about a
    quarter are spliced with another window.
    """
    data, offsets = unpack_binary_column(windows["text"], np.uint8)
    classes = windows["label"].to_numpy()
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = rng.integers(4, 3 * WINDOW, TRAINING_BATCH_SIZE)
    symbols = _encode_windows(data, starts, np.minimum(ends, starts + lengths))
    splice_mask = np.arange(WINDOW)[:, None] >= rng.integers(
        1, 4 * WINDOW, TRAINING_BATCH_SIZE
    )
    return (
        np.where(splice_mask, np.roll(symbols, 1, axis=1), symbols),
        np.where(splice_mask, np.roll(classes, 1), classes),
    )
