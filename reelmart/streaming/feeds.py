"""Streaming CDC for films and customers. The highest `seq` wins regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelmart.maintenance import film_text, writes
from reelmart.maintenance.customers import validate_updates
from reelmart.model.shop import CUSTOMERS, FILM_TEXT
from reelmart.sources.releases import Draft
from reelmart.streaming.sink import build_release_writer


def keep_film_text(
    changes: DataFrame, films: DataFrame, target_dir: str, corrected: bool = False
) -> DataStreamWriter:
    """Apply film changes to the text mirror, initializing it from `films` if it does not exist."""
    initial_draft = Draft(changes.sparkSession, target_dir)
    if FILM_TEXT.name not in initial_draft:
        film_text.initialize_mirror(initial_draft, films)
        initial_draft.publish()

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        film_text.apply_changes(draft, batch_df, corrected)

    return build_release_writer(changes, target_dir, FILM_TEXT.name, apply_batch)


def keep_customers(
    updates: DataFrame, customers: DataFrame, target_dir: str
) -> DataStreamWriter:
    """Upsert valid customer updates, initializing the table from `customers` if needed."""
    initial_draft = Draft(updates.sparkSession, target_dir)
    writes.prepare_for_feed(initial_draft, CUSTOMERS, customers)
    initial_draft.publish()

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        writes.upsert_latest(draft, CUSTOMERS, validate_updates(draft, batch_df))

    return build_release_writer(updates, target_dir, CUSTOMERS.name, apply_batch)
