"""Incrementally update stored facts and aggregates.

Each step finds the stored rows affected by a change batch, recomputes them, and passes only the
delta to the next step. Facts are partitioned by month and sorted by rental, so a step reads the
files containing its ids and rewrites only the partitions that changed. Merges are idempotent:
replaying a batch produces an empty delta and writes nothing.
"""

from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from reelmart.functions.dates import date_key_to_month_key
from reelmart.model.star import (
    AGG_PAYMENT,
    AGG_RENTAL,
    DIM_DATE,
    FACT_PAYMENT,
    FACT_RENTAL,
)
from reelmart.model.tables import Table
from reelmart.operators.joins import filter_by_ids
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.rowsets import union_all
from reelmart.sources.releases import Draft, Release
from reelmart.sources.scratch import materialize
from reelmart.sources.shop import Shop
from reelmart.warehouse import calendar, facts
from reelmart.warehouse.aggregates import (
    aggregate_payments_by_month,
    aggregate_rentals_by_month,
    with_revenue,
)
from reelmart.warehouse.star import CORRECTED

# Rentals and revenue per month, film and store. Unlike AGG_RENTAL, it needs no date dimension.
RENTAL_MONTHS = replace(AGG_RENTAL, name="rental_months", fields=AGG_RENTAL.fields[:-1])

# Tables updated by a change batch, each mapped to the column summed for its control total.
CONTROL_COLUMNS = {
    FACT_RENTAL: "rental_rate",
    FACT_PAYMENT: "amount",
    AGG_RENTAL: "revenue",
    AGG_PAYMENT: "total_amount",
}

_AGGREGATE_INPUTS = {
    AGG_RENTAL: (FACT_PAYMENT, DIM_DATE),
    AGG_PAYMENT: (FACT_PAYMENT, DIM_DATE),
    RENTAL_MONTHS: (FACT_PAYMENT,),
}


class ChangeBatch(NamedTuple):
    """Source rows to upsert, unique by id, and ids to delete after the upserts."""

    rentals: DataFrame
    payments: DataFrame | None = None
    deleted_rentals: DataFrame | None = None
    deleted_payments: DataFrame | None = None

    def written_through(self) -> date | None:
        """Return the earlier of the tables' latest update dates, or None without timestamps."""
        latest_date = to_date(F.max("last_update")).alias("day")
        watermarks = union_all(
            df.agg(latest_date) for df in (self.rentals, self.payments) if df
        )
        return watermarks.agg(F.min("day")).first()[0]


def get_changes_since(shop: Shop, cutoff: Column) -> ChangeBatch:
    """Return rentals and payments whose `last_update` is at or after `cutoff`, or is null."""
    is_recent = col("last_update").isNull() | (col("last_update") >= cutoff)
    return ChangeBatch(shop.rentals.where(is_recent), shop.payments.where(is_recent))


def merge_change_batch(
    draft: Draft, shop: Shop, delivery: ChangeBatch, dimensions: facts.RentalDimensions
) -> None:
    """Merge a batch so the draft's facts, date dimension and aggregates match a full rebuild.

    The draft must contain the rental fact; the other tables are updated if present.
    `shop` is the source with the batch already applied. Only its inventory and date bounds are
    read. Existing rows keep their keys, and `dimensions` is used as is.
    """
    for aggregate, inputs in _AGGREGATE_INPUTS.items():
        if aggregate.name in draft and (
            missing := [t.name for t in inputs if t.name not in draft]
        ):
            raise ValueError(
                f"{aggregate.name} cannot be kept current without {', '.join(missing)}"
            )
    rental_changes = _merge_rentals(draft, delivery, shop.inventory, dimensions)
    if FACT_PAYMENT.name not in draft:
        return
    if delivery.payments is None:
        delivery = delivery._replace(payments=shop.payments.limit(0))
    corrected = bool(draft.marks.get(CORRECTED))
    payment_changes, calendar_change = run_concurrently(
        draft.spark,
        partial(_merge_payments, draft, delivery, rental_changes, dimensions.customers),
        partial(_merge_calendar, draft, shop, corrected),
    )
    days = None if corrected else calendar_change
    run_concurrently(
        draft.spark,
        partial(
            _recompute_rental_aggregates, draft, rental_changes, payment_changes, days
        ),
        partial(_recompute_payment_aggregates, draft, payment_changes, days),
    )


def write_facts(draft: Draft, shop: Shop, dimensions: facts.RentalDimensions) -> None:
    """Fully load both fact tables as the baseline for incremental merges."""
    rentals = facts.build_rental_facts(shop.rentals, shop.inventory, dimensions)
    rentals = draft.write_table(FACT_RENTAL, rentals)
    payments = facts.build_payment_facts(shop.payments, dimensions.customers, rentals)
    draft.write_table(FACT_PAYMENT, payments)


def write_rental_months(draft: Draft) -> None:
    """Build and write `RENTAL_MONTHS` from the stored facts."""
    rentals = with_revenue(draft[FACT_RENTAL.name], draft[FACT_PAYMENT.name])
    draft.write_table(
        RENTAL_MONTHS, aggregate_rentals_by_month(rentals, corrected=True)
    )


def with_merge_action(
    before: DataFrame, after: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Label each row of a merged table as 'inserted', 'updated' or 'kept'."""
    values = struct(*(column for column in after.columns if column not in key_columns))
    previous = before.select(*key_columns, values.alias("_before"))
    action = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == values, "kept")
        .otherwise("updated")
    )
    return after.join(previous, key_columns, "left").select(
        *after.columns, action.alias("action")
    )


def summarize_monthly_changes(before: Release, after: Release) -> DataFrame:
    """Report inserts, updates, deletes, row count and control total per table and month.

    A row that moves between months counts as a delete in one and an insert in the other. Only
    rewritten partitions are compared row by row.
    """
    return union_all(
        _summarize_table_changes(table, before, after) for table in CONTROL_COLUMNS
    )


class _CalendarChange(NamedTuple):
    before: calendar.DateRange
    after: calendar.DateRange

    def crossed_by(self, date_column: str) -> Column:
        """Return whether a date key was added to or removed from the calendar's range."""
        in_old = self.before.holds_key(date_column)
        in_new = self.after.holds_key(date_column)
        return (
            lit(False)
            if self.before == self.after
            else (in_old & ~in_new) | (in_new & ~in_old)
        )


def _merge_rentals(
    draft: Draft,
    delivery: ChangeBatch,
    inventory: DataFrame,
    dimensions: facts.RentalDimensions,
) -> DataFrame:
    ids, upserts = _apply_deletions(
        delivery.rentals, delivery.deleted_rentals, "rental_id"
    )
    replacements = facts.build_rental_facts(upserts, inventory, dimensions)
    return _replace(
        draft, FACT_RENTAL, filter_by_ids(draft[FACT_RENTAL.name], ids), replacements
    )


def _merge_payments(
    draft: Draft, delivery: ChangeBatch, rental_changes: DataFrame, customers: DataFrame
) -> DataFrame:
    """Merge payment changes and refresh `rental_key` where the rental was inserted or deleted."""
    ids, upserts = _apply_deletions(
        delivery.payments, delivery.deleted_payments, "payment_id"
    )
    added_or_deleted = rental_changes.groupBy("rental_id").agg(
        F.sum("sign").alias("sign")
    )
    added_or_deleted = added_or_deleted.where(col("sign") != 0).select("rental_id")
    replaced = filter_by_ids(draft[FACT_PAYMENT.name], ids)
    to_relink = filter_by_ids(draft[FACT_PAYMENT.name], added_or_deleted).join(
        ids, ids.columns, "anti"
    )

    unlinked = to_relink.drop("rental_key")
    incoming = facts.select_payment_measures(upserts).join(customers, "customer_id")
    unlinked = materialize(
        unlinked.unionByName(incoming.select(*unlinked.columns)), "payments"
    )
    referenced_rentals = filter_by_ids(
        draft[FACT_RENTAL.name], unlinked.select("rental_id")
    )
    existing = replaced.unionByName(to_relink)
    return _replace(
        draft,
        FACT_PAYMENT,
        existing,
        facts.with_rental_key(unlinked, referenced_rentals),
    )


def _merge_calendar(draft: Draft, shop: Shop, corrected: bool) -> _CalendarChange:
    if DIM_DATE.name not in draft:
        return _CalendarChange(calendar.DateRange(), calendar.DateRange())
    before = calendar.get_calendar_date_range(draft[DIM_DATE.name])
    after = (
        calendar.get_full_date_range(shop)
        if corrected
        else calendar.get_trading_date_range(shop)
    )
    if after != before:
        draft.write_table(DIM_DATE, calendar.build_date_dimension(draft.spark, after))
    return _CalendarChange(before, after)


def _recompute_rental_aggregates(
    draft: Draft,
    changes: DataFrame,
    payment_changes: DataFrame,
    days: _CalendarChange | None,
) -> None:
    """Recompute the aggregate groups affected by rental, payment or calendar changes."""
    tables = [table for table in (AGG_RENTAL, RENTAL_MONTHS) if table.name in draft]
    if not tables:
        return
    fact = draft[FACT_RENTAL.name]
    affected_dfs = [
        changes.drop("sign"),
        filter_by_ids(fact, payment_changes.select("rental_id")),
    ]
    if days is not None:
        affected_dfs.append(fact.where(days.crossed_by("rental_date_id")))
    groups, months, rentals = _get_affected_groups(
        draft, FACT_RENTAL, tables[0], affected_dfs
    )
    rentals = materialize(rentals, "rentals")
    payments = filter_by_ids(draft[FACT_PAYMENT.name], rentals.select("rental_id"))
    for table in tables:
        rental_revenue = with_revenue(rentals, payments)
        if days is not None and table is AGG_RENTAL:
            rental_revenue = rental_revenue.where(
                days.after.holds_key("rental_date_id")
            )
        existing = draft.read(table.name, months).join(
            groups, groups.columns, "left_semi"
        )
        _replace(
            draft,
            table,
            existing,
            aggregate_rentals_by_month(rental_revenue, corrected=days is None),
        )


def _recompute_payment_aggregates(
    draft: Draft, changes: DataFrame, days: _CalendarChange | None
) -> None:
    if AGG_PAYMENT.name not in draft:
        return
    affected_dfs = [changes.drop("sign")]
    if days is not None:
        affected_dfs.append(
            draft[FACT_PAYMENT.name].where(days.crossed_by("payment_date_id"))
        )
    groups, months, payments = _get_affected_groups(
        draft, FACT_PAYMENT, AGG_PAYMENT, affected_dfs
    )
    if days is not None:
        payments = payments.where(days.after.holds_key("payment_date_id"))
    existing = draft.read(AGG_PAYMENT.name, months).join(
        groups, groups.columns, "left_semi"
    )
    _replace(draft, AGG_PAYMENT, existing, aggregate_payments_by_month(payments))


def _get_affected_groups(
    draft: Draft, fact: Table, aggregate: Table, affected_dfs: list[DataFrame]
) -> tuple[DataFrame, set[int | None], DataFrame]:
    """Return the affected group keys, their month partitions, and all fact rows in those groups."""
    month = date_key_to_month_key(fact.partitioning.column)
    groups = (
        union_all(affected_dfs)
        .withColumn("year_month", month)
        .select(*aggregate.primary_key)
    )
    groups = materialize(groups.distinct(), "groups")
    months = draft.partitions_of(aggregate.name, groups)
    fact_df = draft.read(fact.name, months).withColumn("year_month", month)
    return groups, months, fact_df.join(groups, groups.columns, "left_semi")


def _apply_deletions(
    df: DataFrame, deleted_ids: DataFrame | None, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return all ids affected by a batch, and the rows left to upsert after its deletes."""
    df = df.withColumn("deleted", lit(False))
    if deleted_ids is not None:
        tombstones = deleted_ids.select(key, lit(True).alias("deleted"))
        df = df.join(tombstones, key, "left_anti").unionByName(
            tombstones, allowMissingColumns=True
        )
    df = materialize(df, "delivery")
    return df.select(key), df.where(~col("deleted"))


def _replace(
    draft: Draft, table: Table, existing: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace `existing` rows and return the delta: `sign` is -1 if removed and 1 if added."""
    signed = union_all(
        df.select(*table.columns).to(table.schema).withColumn("sign", lit(sign))
        for df, sign in ((existing, -1), (replacements, 1))
    )
    net_counts = signed.groupBy(*table.columns).agg(F.sum("sign").alias("sign"))
    changes = materialize(net_counts.where(col("sign") != 0), "changes")
    if months := draft.partitions_of(table.name, changes):
        unchanged = draft.read(table.name, months).join(
            changes, list(table.primary_key), "anti"
        )
        added = changes.where(col("sign") > 0).drop("sign")
        draft.replace_partitions(table.name, months, unchanged.unionByName(added))
    return changes


def _summarize_table_changes(
    table: Table, before: Release, after: Release
) -> DataFrame:
    def read_snapshot(
        release: Release, months: set[int | None], alias: str
    ) -> DataFrame:
        month = expr(table.partitioning.expression).cast("int").alias("month")
        df = release.read(table.name, months)
        return df.select(month, *table.primary_key, struct("*").alias(alias))

    months = before.partitions(table.name) | after.partitions(table.name)
    unchanged = {
        m
        for m in months
        if before.paths(table.name, {m}) == after.paths(table.name, {m})
    }
    old_df = read_snapshot(before, months - unchanged, "old")
    new_df = read_snapshot(after, months - unchanged, "new")
    old, new = col("old"), col("new")
    total = zeroifnull(F.sum(new[CONTROL_COLUMNS[table]])).cast("decimal(38,2)")
    return (
        old_df.join(new_df, ["month", *table.primary_key], "full")
        .unionByName(read_snapshot(after, unchanged, "new").withColumn("old", new))
        .groupBy(lit(table.name).alias("table_name"), col("month").alias("year_month"))
        .agg(
            count_if(old.isNull()).alias("inserted"),
            count_if(old != new).alias("updated"),
            count_if(new.isNull()).alias("deleted"),
            count(new).alias("row_count"),
            total.alias("control_total"),
        )
    )
