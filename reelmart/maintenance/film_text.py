"""Maintain the searchable mirror of film ids, titles and descriptions.

Each change is an upsert or a delete, and the mirror holds the latest operation per id. Rows store
the `seq` that wrote them and deleted ids are retained as tombstones, so late, duplicate and
out-of-order changes are safe to apply.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from reelmart.functions.text import apply_collation
from reelmart.model.shop import FILM_TEXT
from reelmart.model.tables import MergeOnRead
from reelmart.sources.releases import Draft, Release, choose_bucketing


def initialize_mirror(draft: Draft, films: DataFrame) -> None:
    """Initialize the mirror from a snapshot of the films table."""
    draft.write(
        FILM_TEXT.name, _snapshot_rows(films), choose_bucketing(films, "film_id")
    )


def read_mirror(release: Release) -> DataFrame:
    """Read the mirror, excluding tombstones and metadata columns."""
    return release[FILM_TEXT.name].where(~col("removed")).select(*FILM_TEXT.columns)


def apply_changes(
    draft: Draft, changes: DataFrame, corrected: bool = False, case_blind: bool = False
) -> None:
    """Append the upserts and deletes from a batch of the film change log to the mirror.

    To match the shop's triggers, updates that only change text to or from null are skipped unless
    `corrected` is set. With `case_blind`, changes only in case or accents are also skipped.
    """
    operations = _to_mirror_operations(changes, case_blind)
    if not corrected:
        operations = operations.where("triggered")
    operations = operations.drop("triggered")
    draft.append(
        FILM_TEXT.name,
        operations,
        fold=MergeOnRead.latest(operations.columns, ["film_id"], "seq"),
    )


def build_corrected_mirror(films: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the mirror with all changes applied; `was_stale` flags rows the triggers get wrong."""
    operations = _to_mirror_operations(changes)
    changed_ids = operations.select("film_id").distinct()
    snapshot = _snapshot_rows(films).withColumn("triggered", lit(True))
    versions = snapshot.join(changed_ids, "film_id", "left_semi").unionByName(
        operations
    )
    state = struct("removed", "title", "description")
    sort_key = struct("seq")
    latest_states = versions.groupBy("film_id").agg(
        max_by(state, sort_key).alias("repaired"),
        max_by(state, when(col("triggered"), sort_key)).alias("mirrored"),
    )
    changed = latest_states.where(~col("repaired.removed")).select(
        "film_id",
        "repaired.title",
        "repaired.description",
        (~col("repaired").eqNullSafe(col("mirrored"))).alias("was_stale"),
    )
    unchanged = films.join(changed_ids, "film_id", "left_anti").select(
        *FILM_TEXT.columns, lit(False).alias("was_stale")
    )
    return unchanged.unionByName(changed)


def _snapshot_rows(films: DataFrame) -> DataFrame:
    return films.select(
        *FILM_TEXT.columns,
        lit(False).alias("removed"),
        lit(None).cast("long").alias("seq"),
    )


def _to_mirror_operations(changes: DataFrame, case_blind: bool = False) -> DataFrame:
    """Convert a change log to upserts and deletes. `triggered` is false for those triggers skip."""
    images = [(col(f"old_{name}"), col(f"new_{name}")) for name in FILM_TEXT.columns]
    old_id, new_id = images[0]
    op = col("op")
    text_pairs = (
        tuple(apply_collation(text, case_blind) for text in pair) for pair in images[1:]
    )
    pairs = [(old_id, new_id), *text_pairs]
    has_change = reduce(or_, (~old.eqNullSafe(new) for old, new in pairs))
    has_non_null_change = reduce(or_, (old != new for old, new in pairs)).eqNullSafe(
        True
    )
    is_update = (op == "update") & old_id.isNotNull() & new_id.isNotNull() & has_change

    def build_operation(condition: Column, removed: bool, *values: Column) -> Column:
        fields = (
            value.alias(name)
            for name, value in zip(FILM_TEXT.columns, values, strict=True)
        )
        return when(condition, struct(*fields, lit(removed).alias("removed")))

    null_text = lit(None).cast("string")
    should_delete = (op == "delete") | (is_update & (old_id != new_id))
    tombstone = build_operation(should_delete, True, old_id, null_text, null_text)
    upsert = build_operation(
        (op == "insert") | is_update, False, *(new for _, new in images)
    )
    triggered = ((op != "update") | has_non_null_change).alias("triggered")
    operations = changes.select(inline(array(tombstone, upsert)), "seq", triggered)
    return operations.where(col("film_id").isNotNull())
