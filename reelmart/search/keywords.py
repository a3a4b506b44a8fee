"""Case-insensitive, accent-sensitive whole-word search, with an optional inverted index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    size,
    struct,
)

from reelmart.functions.text import words
from reelmart.operators.rowsets import top_k


def build_inverted_index(films: DataFrame) -> DataFrame:
    """Count the occurrences of each word in each film's title and description.

    Rows are sorted by word within each partition, so searches skip most Parquet pages in each file.
    """
    fields = array(
        struct(col("title").alias("text"), lit(True).alias("in_title")),
        struct(col("description").alias("text"), lit(False).alias("in_title")),
    )
    return (
        films.select("film_id", inline(fields))
        .select(explode(words("text")).alias("word"), "film_id", "in_title")
        .groupBy("word", "film_id")
        .agg(
            count_if("in_title").alias("title_hits"),
            count_if(~col("in_title")).alias("description_hits"),
        )
        .sortWithinPartitions("word")
    )


def search_texts(films: DataFrame, terms: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` films by hit count, using a single scan and no shuffle."""
    all_words = words(concat_ws(" ", "title", "description"))
    hits = size(F.filter(all_words, lambda word: _matches_any_term(word, terms))).cast(
        "long"
    )
    return _top_k_by_hits(
        films.select("film_id", "title", hits.alias("hits")), k
    ).where(col("hits") > 0)


def search_index(
    index: DataFrame, films: DataFrame, terms: Sequence[str], k: int
) -> DataFrame:
    """Return the same results as `search_texts`, using a stored inverted index."""
    hits = F.sum(col("title_hits") + col("description_hits")).alias("hits")
    matches = (
        index.where(_matches_any_term(col("word"), terms)).groupBy("film_id").agg(hits)
    )
    top_matches = broadcast(_top_k_by_hits(matches, k))
    return films.join(top_matches, "film_id").select(
        "position", "film_id", "title", "hits"
    )


def _matches_any_term(word: Column, terms: Sequence[str]) -> Column:
    return word.isin([lower(lit(term)) for term in terms])


def _top_k_by_hits(scored_films: DataFrame, k: int) -> DataFrame:
    return top_k(scored_films, k, desc("hits"), "film_id")
