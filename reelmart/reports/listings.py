"""Customer, staff, film and actor listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    explode_outer,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reelmart.functions.text import (
    capitalize_name,
    category_entry_names,
    apply_collation,
    full_name,
    join_sorted,
)
from reelmart.sources.shop import Shop
from reelmart.warehouse.dimensions import category_entries, with_location


def customer_list(shop: Shop) -> DataFrame:
    """List customers with a complete address. `notes` is 'active' or empty; `sid` is the home store."""
    notes = when(col("active"), "active").otherwise("").alias("notes")
    return _contact_listing(shop.rental_customers, "customer_id", shop.addresses, notes)


def staff_list(shop: Shop) -> DataFrame:
    """List staff members with a complete address, including inactive staff."""
    return _contact_listing(shop.staff, "staff_id", shop.addresses)


def film_list(
    shop: Shop, readable_names: bool = False, case_blind: bool = False
) -> DataFrame:
    """Return one row per film and category name, with the price and a sorted list of actors.

    If several of a film's categories share a name, each actor is repeated once per category.
    With `case_blind`, category names are deduplicated ignoring case and accents, keeping the first
    in code-point order. Actors are concatenated into one string, so all of a film's actor names
    are collected in a single task.
    """

    def get_matching_names(category: Column) -> Column:
        collated_category = apply_collation(category, case_blind)
        return F.filter(
            "mentions",
            lambda entry: apply_collation(entry, case_blind) == collated_category,
        )

    categories = col("mentions")
    if case_blind:
        categories = transform(
            categories, lambda entry: array_min(get_matching_names(entry))
        )
    actor_name = full_name()
    if readable_names:
        actor_name = full_name(
            capitalize_name("first_name"), capitalize_name("last_name")
        )
    actors_by_film = (
        shop.film_actors.join(
            shop.actors.select("actor_id", actor_name.alias("name")), "actor_id"
        )
        .groupBy("film_id")
        .agg(collect_list("name").alias("cast"))
    )
    films_by_category = (
        shop.films.withColumn("mentions", category_entry_names())
        .join(actors_by_film, "film_id", "left")
        .withColumn("category", explode_outer(array_distinct(categories)))
    )
    repeat_count = size(get_matching_names(col("category")))
    actor_names = flatten(array_repeat("cast", greatest(repeat_count, lit(1))))
    return films_by_category.select(
        col("film_id").alias("fid"),
        "title",
        "description",
        "category",
        col("rental_rate").alias("price"),
        "length",
        "rating",
        join_sorted(actor_names).alias("actors"),
    )


def actor_info(shop: Shop, case_blind: bool = False) -> DataFrame:
    """Return each actor's filmography as a single string, such as 'Farce: A, B; Heist: A'.

    With `case_blind`, titles and categories are sorted ignoring case and accents. Sections that
    differ only in case or accents are deduplicated, keeping the first.
    """

    def build_sort_struct(key: Column, text: Column) -> Column:
        return struct(apply_collation(key, case_blind).alias("key"), text.alias("text"))

    titles = sort_array(collect_list("title"))
    if case_blind:
        titles = sort_array(
            collect_list(build_sort_struct(col("title"), col("title")))
        )["text"]
    section = build_sort_struct(
        col("name"), concat("name", lit(": "), array_join(titles, ", "))
    )
    sections = (
        shop.film_actors.join(
            category_entries(shop.films, "film_id", "title"), "film_id"
        )
        .groupBy("actor_id", "category_id", "name")
        .agg(section.alias("section"))
    )
    if case_blind:
        grouped_sections = sections.groupBy(
            "actor_id", apply_collation(col("section.text"))
        )
        sections = grouped_sections.agg(F.min("section").alias("section"))
    sorted_sections = array_distinct(sort_array(collect_list("section"))["text"])
    filmographies = sections.groupBy("actor_id").agg(
        array_join(sorted_sections, "; ").alias("film_info")
    )
    return shop.actors.select("actor_id", "first_name", "last_name").join(
        filmographies, "actor_id", "left"
    )


def with_complete_location(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add the address columns, keeping only rows whose address has both a city and a country."""
    is_complete = col("city").isNotNull() & col("country").isNotNull()
    return with_location(df, addresses).where(is_complete)


def _contact_listing(
    contacts: DataFrame, id_column: str, addresses: DataFrame, *extra_columns: Column
) -> DataFrame:
    return with_complete_location(contacts, addresses).select(
        col(id_column).alias("id"),
        full_name().alias("name"),
        "address",
        col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        *extra_columns,
        col("store_id").alias("sid"),
    )
