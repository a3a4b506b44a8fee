"""The shop schema: ten source tables, the derived film text table and two change feeds."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql.types import ArrayType, StructField, StructType

from reelmart.model.tables import (
    BIGINT,
    BINARY,
    BOOLEAN,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    ComputedDefault,
    Field,
    ForeignKey,
    OnDelete,
    Table,
    index_by_name,
)

# The shop database's allowed values for ratings, special features and prices.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
SPECIAL_FEATURES = ("Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes")
RATE_BOUNDS = (Decimal("-99.99"), Decimal("99.99"))
AMOUNT_BOUNDS = (Decimal("-999.99"), Decimal("999.99"))

CATEGORY_ENTRY = StructType(
    [StructField("category_id", BIGINT), StructField("name", TEXT)]
)

_FIRST_NAME = Field("first_name", TEXT, max_length=45)
_LAST_NAME = Field("last_name", TEXT, max_length=45)
_EMAIL = Field("email", TEXT, nullable=True, max_length=50)
_ACTIVE = Field("active", BOOLEAN, default=True)
LAST_UPDATE = Field("last_update", TIMESTAMP_NTZ, default=ComputedDefault.LOAD_TIME)

ACTORS = Table(
    "actors",
    (Field("actor_id", BIGINT), _FIRST_NAME, _LAST_NAME, LAST_UPDATE),
    primary_key=("actor_id",),
)

ADDRESSES = Table(
    "addresses",
    (
        Field("address_id", BIGINT),
        Field("address", TEXT, max_length=50),
        Field("address2", TEXT, nullable=True, max_length=50),
        Field("district", TEXT, max_length=20),
        Field("city", TEXT, nullable=True, max_length=50),
        Field("country", TEXT, nullable=True, max_length=50),
        Field("postal_code", TEXT, nullable=True, max_length=10),
        Field("phone", TEXT, max_length=20),
        Field("location", BINARY),
        LAST_UPDATE,
    ),
    primary_key=("address_id",),
)

FILMS = Table(
    "films",
    (
        Field("film_id", BIGINT),
        Field("title", TEXT, max_length=128),
        Field("description", TEXT, nullable=True),
        Field("release_year", INT, nullable=True, bounds=(1901, 2155)),
        Field("language_name", TEXT, nullable=True, max_length=20),
        Field("original_language_name", TEXT, nullable=True, max_length=20),
        Field("rental_duration", INT, default=3, bounds=(0, 255)),
        Field("rental_rate", MONEY, default=Decimal("4.99"), bounds=RATE_BOUNDS),
        Field("length", INT, nullable=True, bounds=(0, 65535)),
        Field(
            "replacement_cost", MONEY, default=Decimal("19.99"), bounds=AMOUNT_BOUNDS
        ),
        Field("rating", TEXT, nullable=True, default="G", allowed=RATINGS),
        Field(
            "special_features", ArrayType(TEXT), nullable=True, allowed=SPECIAL_FEATURES
        ),
        Field("categories", ArrayType(CATEGORY_ENTRY), nullable=True),
        LAST_UPDATE,
    ),
    primary_key=("film_id",),
)

FILM_ACTORS = Table(
    "film_actors",
    (Field("actor_id", BIGINT), Field("film_id", BIGINT), LAST_UPDATE),
    primary_key=("actor_id", "film_id"),
    foreign_keys=(ForeignKey("actor_id", "actors"), ForeignKey("film_id", "films")),
)

INVENTORY = Table(
    "inventory",
    (
        Field("inventory_id", BIGINT),
        Field("film_id", BIGINT),
        Field("store_id", BIGINT),
        LAST_UPDATE,
    ),
    primary_key=("inventory_id",),
    foreign_keys=(ForeignKey("film_id", "films"), ForeignKey("store_id", "stores")),
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("staff_id", BIGINT),
        Field("rental_id", BIGINT, nullable=True),
        Field("amount", MONEY, bounds=AMOUNT_BOUNDS),
        Field("payment_date", TIMESTAMP_NTZ),
        replace(LAST_UPDATE, nullable=True),
    ),
    primary_key=("payment_id",),
    foreign_keys=(
        ForeignKey("rental_id", "rentals", OnDelete.SET_NULL),
        ForeignKey("customer_id", "rental_customers"),
        ForeignKey("staff_id", "staff"),
    ),
)

RENTALS = Table(
    "rentals",
    (
        Field("rental_id", BIGINT),
        Field("rental_date", TIMESTAMP_NTZ),
        Field("inventory_id", BIGINT),
        Field("customer_id", BIGINT),
        Field("return_date", TIMESTAMP_NTZ, nullable=True),
        Field("staff_id", BIGINT),
        LAST_UPDATE,
    ),
    primary_key=("rental_id",),
    unique_keys=(("rental_date", "inventory_id", "customer_id"),),
    foreign_keys=(
        ForeignKey("inventory_id", "inventory"),
        ForeignKey("customer_id", "rental_customers"),
        ForeignKey("staff_id", "staff"),
    ),
)

# The customer attributes that a store can update.
CUSTOMER_ATTRIBUTES = (
    Field("store_id", BIGINT),
    _FIRST_NAME,
    _LAST_NAME,
    _EMAIL,
    Field("address_id", BIGINT),
    _ACTIVE,
    Field("create_date", TIMESTAMP_NTZ),
)

CUSTOMERS = Table(
    "rental_customers",
    (
        Field("customer_id", BIGINT),
        *CUSTOMER_ATTRIBUTES,
        replace(LAST_UPDATE, nullable=True),
    ),
    primary_key=("customer_id",),
    foreign_keys=(
        ForeignKey("store_id", "stores"),
        ForeignKey("address_id", "addresses"),
    ),
)

STAFF = Table(
    "staff",
    (
        Field("staff_id", BIGINT),
        _FIRST_NAME,
        _LAST_NAME,
        Field("address_id", BIGINT),
        Field("picture", BINARY, nullable=True),
        _EMAIL,
        Field("store_id", BIGINT),
        _ACTIVE,
        Field("username", TEXT, max_length=16),
        Field("password", TEXT, nullable=True, max_length=40),
        LAST_UPDATE,
    ),
    primary_key=("staff_id",),
    foreign_keys=(
        ForeignKey("store_id", "stores"),
        ForeignKey("address_id", "addresses"),
    ),
)

STORES = Table(
    "stores",
    (
        Field("store_id", BIGINT),
        Field("manager_staff_id", BIGINT),
        Field("address_id", BIGINT),
        LAST_UPDATE,
    ),
    primary_key=("store_id",),
    unique_keys=(("manager_staff_id",),),
    foreign_keys=(
        ForeignKey("manager_staff_id", "staff"),
        ForeignKey("address_id", "addresses"),
    ),
)

FILM_TEXT = Table(
    "film_text",
    (
        Field("film_id", BIGINT),
        Field("title", TEXT, max_length=255),
        Field("description", TEXT, nullable=True),
    ),
    primary_key=("film_id",),
)

FILM_CHANGES = Table(
    "film_changes",
    (
        Field("seq", BIGINT),
        Field("changed_at", TIMESTAMP_NTZ),
        Field("op", TEXT),
        Field("old_film_id", BIGINT, nullable=True),
        Field("old_title", TEXT, nullable=True),
        Field("old_description", TEXT, nullable=True),
        Field("new_film_id", BIGINT, nullable=True),
        Field("new_title", TEXT, nullable=True),
        Field("new_description", TEXT, nullable=True),
    ),
    primary_key=("seq",),
)

CUSTOMER_UPDATES = Table(
    "customer_updates",
    (
        Field("seq", BIGINT),
        Field("changed_at", TIMESTAMP_NTZ),
        Field("customer_id", BIGINT),
        *CUSTOMER_ATTRIBUTES,
    ),
    primary_key=("seq",),
)

SOURCE_TABLES = index_by_name(
    PAYMENTS,
    RENTALS,
    INVENTORY,
    CUSTOMERS,
    ADDRESSES,
    STORES,
    STAFF,
    FILMS,
    ACTORS,
    FILM_ACTORS,
)
FEEDS = index_by_name(FILM_CHANGES, CUSTOMER_UPDATES)
SHOP_TABLES = SOURCE_TABLES | FEEDS
