"""The fully normalized shop schema: sixteen tables with 22 foreign keys.

Countries, cities, languages and categories are separate lookup tables. `address_rows` and
`film_rows` reference them by id, whereas the denormalized `addresses` and `films` store names.
"""

from dataclasses import replace

from reelmart.model import shop
from reelmart.model.tables import BIGINT, TEXT, Field, ForeignKey, Table, index_by_name

_RENAMED_TABLES = {"addresses": "address_rows", "films": "film_rows"}

# Maps each denormalized lookup column to the foreign key columns that replace it in this schema.
_DENORMALIZED_COLUMNS = {
    "city": [Field("city_id", BIGINT)],
    "country": [],
    "language_name": [Field("language_id", BIGINT)],
    "original_language_name": [Field("original_language_id", BIGINT, nullable=True)],
    "categories": [],
}


def _normalize_table(table: Table, **lookups: str) -> Table:
    fks = (
        replace(fk, parent=_RENAMED_TABLES.get(fk.parent, fk.parent))
        for fk in table.foreign_keys
    )
    return replace(
        table,
        name=_RENAMED_TABLES.get(table.name, table.name),
        fields=tuple(
            new
            for old in table.fields
            for new in _DENORMALIZED_COLUMNS.get(old.name, [old])
        ),
        foreign_keys=(*fks, *(ForeignKey(*reference) for reference in lookups.items())),
    )


def _lookup_table(
    name: str, key: str, *fields: Field, parent: ForeignKey | None = None
) -> Table:
    columns = (Field(key, BIGINT), *fields, shop.LAST_UPDATE)
    return Table(
        name, columns, primary_key=(key,), foreign_keys=(parent,) if parent else ()
    )


COUNTRIES = _lookup_table(
    "countries", "country_id", Field("country", TEXT, max_length=50)
)
CITIES = _lookup_table(
    "cities",
    "city_id",
    Field("city", TEXT, max_length=50),
    Field("country_id", BIGINT, nullable=True),
    parent=ForeignKey("country_id", "countries"),
)
LANGUAGES = _lookup_table(
    "languages", "language_id", Field("name", TEXT, max_length=20)
)
CATEGORIES = _lookup_table(
    "categories", "category_id", Field("name", TEXT, max_length=25)
)

ADDRESS_ROWS = _normalize_table(shop.ADDRESSES, city_id="cities")
FILM_ROWS = _normalize_table(
    shop.FILMS, language_id="languages", original_language_id="languages"
)
FILM_TEXTS = replace(shop.FILM_TEXT, name="film_texts")
FILM_CATEGORIES = Table(
    "film_categories",
    (Field("film_id", BIGINT), Field("category_id", BIGINT), shop.LAST_UPDATE),
    primary_key=("film_id", "category_id"),
    foreign_keys=(
        ForeignKey("film_id", "film_rows"),
        ForeignKey("category_id", "categories"),
    ),
)

# Every table except `film_texts`, which only duplicates film columns.
BASE_TABLES = index_by_name(
    COUNTRIES,
    CITIES,
    LANGUAGES,
    CATEGORIES,
    ADDRESS_ROWS,
    FILM_ROWS,
    FILM_CATEGORIES,
    *(
        _normalize_table(table)
        for name, table in shop.SOURCE_TABLES.items()
        if name not in _RENAMED_TABLES
    ),
)
NORMALIZED_TABLES = BASE_TABLES | index_by_name(FILM_TEXTS)

# Exports combine the four lookup tables into one file, with `kind` identifying each row's table.
LOOKUPS = _lookup_table(
    "lookups",
    "lookup_id",
    Field("kind", TEXT),
    Field("name", TEXT),
    Field("country_id", BIGINT, nullable=True),
)
LOOKUP_KINDS = index_by_name(COUNTRIES, CITIES, LANGUAGES, CATEGORIES)

# The files that replace `addresses` and `films` in an export.
EXPORT_FILES = index_by_name(LOOKUPS, ADDRESS_ROWS, FILM_ROWS, FILM_CATEGORIES)
