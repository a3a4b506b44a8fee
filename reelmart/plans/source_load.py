"""Validate and load the source tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from reelmart.functions.rules import build_validation_rules
from reelmart.maintenance.film_text import initialize_mirror
from reelmart.model.shop import FILMS, SOURCE_TABLES
from reelmart.model.tables import Table
from reelmart.operators.conform import validate_rows
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import union_all
from reelmart.sources.releases import Draft, Release
from reelmart.sources.shop import Shop


def load_source(shop: Shop, target_dir: str | None = None) -> Release:
    """Publish each table's valid rows, its invalid rows as `NAME_rejected`, and the text mirror.

    Foreign keys are not validated, so the tables can be loaded independently.
    """
    draft = Draft(shop.spark, target_dir)

    def load_table(table: Table) -> None:
        valid_df, rejected_df = validate_rows(
            shop[table.name], build_validation_rules(table.fields)
        )
        loaded_df = draft.write_table(table, valid_df)
        draft.write(f"{table.name}_rejected", rejected_df)
        if table is FILMS:
            initialize_mirror(draft, loaded_df)

    run_concurrently(
        shop.spark, *(partial(load_table, table) for table in SOURCE_TABLES.values())
    )
    return draft.publish()


def summarize_load(release: Release) -> DataFrame:
    """Return read, loaded and rejected row counts per table, computed from the stored output."""

    def count_rows(table_name: str, suffix: str, output_col: str) -> DataFrame:
        return release[table_name + suffix].agg(
            lit(table_name).alias("table_name"), count("*").alias(output_col)
        )

    loaded_counts_df = union_all(
        count_rows(name, "", "rows_loaded") for name in SOURCE_TABLES
    )
    rejected_counts_df = union_all(
        count_rows(name, "_rejected", "rows_rejected") for name in SOURCE_TABLES
    )
    rows_read = (col("rows_loaded") + col("rows_rejected")).alias("rows_read")
    return loaded_counts_df.join(rejected_counts_df, "table_name").select(
        "table_name", rows_read, "rows_loaded", "rows_rejected"
    )
