"""Search jobs."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.search import keywords
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop

INDEX = "film_text_index"


def film_text_index(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build and publish the inverted index over film titles and descriptions."""
    draft = Draft(spark, target_dir)
    draft.write(
        INDEX, keywords.build_inverted_index(Shop.from_folder(spark, source_dir).films)
    )
    return draft.publish()[INDEX]


def search_film_text(
    spark: SparkSession,
    source_dir: str,
    terms: tuple[str, ...] = ("harbor", "lantern"),
    k: int = 20,
    index_dir: str | None = None,
) -> DataFrame:
    """Return the top `k` films by term frequency, using the index in `index_dir` if given."""
    films = Shop.from_folder(spark, source_dir).films
    if index_dir is None:
        return keywords.search_texts(films, terms, k)
    return keywords.search_index(Release(spark, index_dir)[INDEX], films, terms, k)
