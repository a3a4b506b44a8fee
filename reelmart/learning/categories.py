"""Predict each film's category from its title and description."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    lit,
    log,
    log1p,
    size,
    struct,
    when,
    zeroifnull,
)

from reelmart.functions.text import distinct_category_names, words
from reelmart.sources.scratch import materialize

# Smoothing pseudo-count of films per word, distributed in proportion to category size. This
# down-weights rare words, which are often just proper names, instead of discarding them.
PRIOR_FILMS = 80


def suggest_categories(films: DataFrame) -> DataFrame:
    """Predict a category and confidence per film with naive Bayes over all words and categories.

    The model is a table of film counts per word and label, and scoring is a join against it.
    Scoring is leave-one-out: each film's own contribution is subtracted from every count, so
    agreement with its labels measures accuracy without label leakage.
    """
    # Add an empty token to every film so those with no known words get the most frequent label.
    terms = array_union(words(concat_ws(" ", "title", "description")), array(lit("")))
    names = coalesce(distinct_category_names(), array().cast("array<string>")).alias(
        "names"
    )
    tokenized = materialize(
        films.select("film_id", names, terms.alias("words")), "film-words"
    )
    film_words = tokenized.select("film_id", "names", explode("words").alias("word"))
    word_counts = (
        film_words.select("word", explode("names").alias("name"))
        .groupBy("word", "name")
        .count()
    )
    word_counts = materialize(word_counts, "word-labels")
    label_counts = word_counts.where(col("word") == "").select(
        "name", col("count").alias("size")
    )
    total_labels = label_counts.agg(zeroifnull(F.sum("size"))).first()[0]

    held_out_count = array_contains("names", col("name")).cast("int")
    training_count = col("count") - held_out_count
    prior = (col("size") - held_out_count) / (total_labels - size("names"))
    word_score = when(col("word") == "", log(prior)).otherwise(
        log1p(training_count / (PRIOR_FILMS * prior))
    )
    scores = (
        film_words.join(word_counts.join(label_counts, "name"), "word")
        .where(training_count > 0)
        .groupBy("film_id", "name")
        .agg(F.round(F.sum(word_score), 9).alias("score"))
    )
    has_category = (size("names") > 0).alias("has_category")
    predictions = _select_top_prediction(materialize(scores, "scores"))
    return tokenized.select("film_id", has_category).join(
        predictions, "film_id", "left"
    )


def _select_top_prediction(scores: DataFrame) -> DataFrame:
    """Return each film's category with the highest log `score`, and its softmax probability."""
    top_prediction = F.min(struct((-col("score")).alias("cost"), "name")).alias(
        "leader"
    )
    return (
        scores.join(scores.groupBy("film_id").agg(top_prediction), "film_id")
        .groupBy("film_id", col("leader.name").alias("suggested_category"))
        .agg((1 / F.sum(exp(col("score") + col("leader.cost")))).alias("confidence"))
    )
