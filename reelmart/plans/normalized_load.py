"""Load a normalized export into a target that can be read as normalized or denormalized tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, count, lit, transform

from reelmart.model.normalized import NORMALIZED_TABLES
from reelmart.model.shop import ADDRESSES, FILMS
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import union_all
from reelmart.sources.normalized import denormalize_table
from reelmart.sources.releases import Draft, Release
from reelmart.sources.tables import TableProvider


def load_normalized(
    spark: SparkSession, tables: TableProvider, target_dir: str | None = None
) -> Release:
    """Publish the sixteen normalized tables unchanged, plus denormalized addresses and films."""
    draft = Draft(spark, target_dir)
    source_dfs = {name: tables[name] for name in NORMALIZED_TABLES}
    loads = [(table, source_dfs[name]) for name, table in NORMALIZED_TABLES.items()]
    loads += [
        (table, denormalize_table(source_dfs, table)) for table in (ADDRESSES, FILMS)
    ]
    run_concurrently(spark, *(partial(draft.write_table, *load) for load in loads))
    return draft.publish()


def build_load_report(release: Release) -> DataFrame:
    """Report the stored lookup values for each address and film, and each table's row count."""
    addresses_df = release[ADDRESSES.name].select(
        lit("address").alias("item"),
        col("address_id").alias("row_id"),
        "city",
        "country",
    )
    category_labels = transform(
        "categories", lambda c: concat(c["category_id"], lit(":"), c["name"])
    )
    films_df = release[FILMS.name].select(
        lit("film").alias("item"),
        col("film_id").alias("row_id"),
        "language_name",
        "original_language_name",
        array_join(category_labels, "|").alias("categories"),
    )
    counts_df = union_all(
        release[name].agg(lit(name).alias("item"), count("*").alias("row_count"))
        for name in NORMALIZED_TABLES
    )
    lookup_values_df = addresses_df.unionByName(films_df, allowMissingColumns=True)
    return lookup_values_df.unionByName(counts_df, allowMissingColumns=True)
