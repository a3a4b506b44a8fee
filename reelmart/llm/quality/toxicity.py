"""Learn a weighted toxicity lexicon from labeled documents and score texts with it."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, zeroifnull

from reelmart.llm.common.arrays import run_starts
from reelmart.llm.common.tasks import (
    Columns,
    map_batches,
    split_batches,
    text_to_bytes,
    apply_text_udf,
)
from reelmart.llm.common.training import Adam, sample_balanced
from reelmart.llm.quality.folding import tokenize_and_fold
from reelmart.llm.quality.lexicon import EXCEPTIONS, Lexicon, length_scale
from reelmart.sources.scratch import materialize

THRESHOLD = 0.5
MAX_EXAMPLES = 40_000
STEM_LENGTHS = range(4, 9)

# Thresholds for a candidate term: the number of toxic examples containing it, the ratio of its toxic
# rate to its clean rate, and its log-likelihood ratio against independence from the label.
MIN_TOXIC_EXAMPLES = 2
MIN_RATE_RATIO = 4
MIN_LOG_LIKELIHOOD_RATIO = 3.8

# Drop a stem if a single longer term accounts for at least this fraction of its toxic examples.
STEM_OVERLAP = 0.9

TRAINING_STEPS = 150
LEARNING_RATE = 0.3
WEIGHT_DECAY = 0.1
MIN_WEIGHT = 0.05

# With so many terms tested, some reach a log-likelihood ratio of about this size by chance. Terms
# below it are regularized much more strongly.
CHANCE_LOG_LIKELIHOOD_RATIO = 15.0

# Cap the bias so that a text with no matches is classified as clean, regardless of class balance.
MAX_BIAS = -1.0


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Learn terms and weights from at most `max_examples` labeled documents.

    `labels` has `doc_id` and `toxic` (1 or 0); null labels are ignored, and a document with
    conflicting labels counts as toxic. Candidates are all words and stems that are significantly
    more common in toxic examples. Their weights are fitted by non-negative logistic regression,
    which downweights words that merely co-occur with insults. Without toxic examples the lexicon
    is empty.
    """
    valid_labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    matched_labels_df = materialize(
        deduped_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels_df = broadcast(
        sample_balanced(matched_labels_df, "toxic", max_examples)
    )
    texts_df = docs.select("doc_id", text_to_bytes().alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    deduped_texts_df = texts_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    examples_df = materialize(deduped_texts_df, "examples")
    terms, log_likelihood_ratios = _select_candidate_terms(examples_df)
    if not terms:
        return Lexicon({}, exceptions=exceptions)
    decay = WEIGHT_DECAY * (
        1 + (CHANCE_LOG_LIKELIHOOD_RATIO / np.maximum(log_likelihood_ratios, 1)) ** 3
    )
    weights, bias = _fit_term_weights(
        _extract_features(examples_df, terms, exceptions), decay
    )
    term_weights = {
        term: w
        for term, w in zip(terms, weights.tolist(), strict=True)
        if w >= MIN_WEIGHT
    }
    return Lexicon(term_weights, bias, exceptions)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each row, returning `doc_id`, a `score` from 0 to 1, `n_matches` and the matched `terms`.

    Texts are not truncated. Null and empty texts score the same as any text with no matches.
    Duplicate rows and null ids are scored normally, and an empty input returns no rows.
    """
    return docs.select("doc_id", _predict_toxicity(docs, lexicon).alias("it")).select(
        "doc_id", "it.*"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`. Preserves all columns and requires no shuffle."""
    return docs.where(_predict_toxicity(docs, lexicon)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, lexicon: Lexicon) -> Column:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def predict(texts: pa.Array) -> Columns:
        scores, matches = zip(
            *(
                broadcast_lexicon.value.assess(text.decode())
                for text in texts.to_pylist()
            )
        )
        return (
            scores,
            [counts.total() for counts in matches],
            [sorted(counts) for counts in matches],
        )

    schema = "score double, n_matches long, terms array<string>"
    return apply_text_udf(docs.sparkSession, predict, schema)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each batch's words and stems with their toxic and clean document frequencies."""
    for batch in split_batches(batches):
        texts = [tokenize_and_fold(text.decode()) for text in batch["text"].to_pylist()]
        word_lists = pa.array(texts, pa.list_(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        word_rows = word_lists.value_parent_indices().to_numpy()
        word_ids = words.indices.to_numpy()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for word_forms in (
            words.dictionary,
            *(_extract_stems(words.dictionary, n) for n in STEM_LENGTHS),
        ):
            terms = word_forms.dictionary_encode()
            term_ids = terms.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
            pairs = np.sort((term_ids * len(batch) + word_rows)[term_ids >= 0])
            term_ids, term_rows = np.divmod(pairs[run_starts(pairs)], len(batch))
            counts = np.bincount(
                2 * term_ids + is_toxic[term_rows], minlength=2 * len(terms.dictionary)
            )
            yield terms.dictionary, counts[1::2], counts[::2]


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


def _select_candidate_terms(examples_df: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return candidate terms and their log-likelihood ratios against independence from the label."""
    is_toxic = col("toxic")
    total_toxic, total_clean = examples_df.agg(
        count_if(is_toxic) + 1, count_if(~is_toxic) + 1
    ).first()
    counts_df = map_batches(
        examples_df, _count_terms, "term string, in_toxic long, in_clean long"
    )
    totals_df = counts_df.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("in_toxic", "in_clean"))
    )
    toxic_count = col("in_toxic")
    clean_count = col("in_clean")
    pooled_rate = (toxic_count + clean_count) / (total_toxic + total_clean)
    llr = sum(
        zeroifnull(observed * log(observed / (pooled_rate * class_size)))
        for observed, class_size in (
            (toxic_count, total_toxic),
            (clean_count, total_clean),
        )
    )
    meets_rate_ratio = (
        toxic_count / total_toxic >= MIN_RATE_RATIO * (clean_count + 0.5) / total_clean
    )
    # Lower the threshold for tiny samples, where even a perfect predictor has a low log-likelihood ratio.
    min_llr = min(
        MIN_LOG_LIKELIHOOD_RATIO,
        total_toxic * math.log1p(total_clean / total_toxic) / 2,
    )
    candidates_df = totals_df.where(
        meets_rate_ratio & (toxic_count >= MIN_TOXIC_EXAMPLES) & (llr >= min_llr)
    )
    term_stats = {
        row["term"]: row for row in candidates_df.withColumn("evidence", llr).collect()
    }
    redundant_stems = {
        stem
        for term, row in term_stats.items()
        for stem in (term[:length] + "*" for length in STEM_LENGTHS)
        if stem != term
        and stem in term_stats
        and row.in_toxic >= STEM_OVERLAP * term_stats[stem].in_toxic
    }
    terms = sorted(term_stats.keys() - redundant_stems)
    return terms, np.array([term_stats[term]["evidence"] for term in terms])


def _extract_features(
    examples_df: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> pa.Table:
    """Return each example's sparse features: matched term ids and their length-normalized counts."""
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}
    matcher = Lexicon(dict.fromkeys(terms, 1.0), exceptions=exceptions)

    def featurize(text: bytes) -> tuple[list[int], list[float]]:
        words = tokenize_and_fold(text.decode())
        matches = matcher.matches(words)
        scale = length_scale(len(words))
        return [term_to_id[term] for term in matches], [
            count * scale for count in matches.values()
        ]

    features = apply_text_udf(
        examples_df.sparkSession,
        lambda texts: zip(*map(featurize, texts.to_pylist())),
        "terms array<int>, values array<double>",
    )
    features_df = examples_df.select("doc_id", "toxic", features.alias("it"))
    return features_df.select("doc_id", "toxic", "it.*").toArrow().sort_by("doc_id")


def _fit_term_weights(
    features: pa.Table, decay: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit term weights and bias, upweighting toxic examples when they are the minority class."""
    is_toxic = features["toxic"].to_numpy()
    sample_weights = np.where(
        is_toxic, max(np.count_nonzero(~is_toxic) / np.count_nonzero(is_toxic), 1), 1
    )
    term_lists = features["terms"].combine_chunks()
    rows = term_lists.value_parent_indices().to_numpy()
    columns = term_lists.flatten().to_numpy()
    values = features["values"].combine_chunks().flatten().to_numpy()
    weights = np.zeros(len(decay))
    bias = np.full(1, MAX_BIAS)
    optimizer = Adam([weights, bias], LEARNING_RATE, TRAINING_STEPS)
    for _ in range(TRAINING_STEPS):
        logits = bias + np.bincount(rows, values * weights[columns], len(is_toxic))
        errors = (0.5 + 0.5 * np.tanh(logits / 2) - is_toxic) * sample_weights
        gradients = (
            np.bincount(columns, values * errors[rows], len(decay)) + decay * weights
        )
        optimizer.step([gradients, errors.sum() + WEIGHT_DECAY * bias])
        np.maximum(weights, 0, out=weights)
        np.minimum(bias, MAX_BIAS, out=bias)
    return weights, bias.item()
