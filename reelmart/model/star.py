"""The star schema: six dimensions, three facts and two monthly aggregates."""

from reelmart.model.tables import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    TOTAL,
    Field,
    ForeignKey,
    Table,
    partition_by_month,
    index_by_name,
)

_CUSTOMER = ForeignKey("customer_key", "dim_customer")
_FILM = ForeignKey("film_key", "dim_film")
_STORE = ForeignKey("store_key", "dim_store")

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_id", INT),
        Field("full_date", DATE),
        Field("date_day", INT),
        Field("date_month", INT),
        Field("date_quarter", INT),
        Field("date_year", INT),
        Field("day_name", TEXT),
        Field("month_name", TEXT),
        Field("is_weekend", BOOLEAN, nullable=True, default=False),
    ),
    primary_key=("date_id",),
    unique_keys=(("full_date",),),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", BIGINT),
        Field("customer_id", BIGINT),
        Field("first_name", TEXT),
        Field("last_name", TEXT),
        Field("email", TEXT, nullable=True),
        Field("customer_status", TEXT, nullable=True, default="active"),
        Field("address", TEXT, nullable=True),
        Field("city", TEXT, nullable=True),
        Field("postal_code", TEXT, nullable=True),
        Field("country", TEXT, nullable=True),
        Field("store_id", BIGINT, nullable=True),
        Field("date_created", TIMESTAMP_NTZ, nullable=True),
    ),
    primary_key=("customer_key",),
    unique_keys=(("customer_id",),),
)

DIM_FILM = Table(
    "dim_film",
    (
        Field("film_key", BIGINT),
        Field("film_id", BIGINT),
        Field("title", TEXT),
        Field("description", TEXT, nullable=True),
        Field("release_year", INT, nullable=True),
        Field("language", TEXT, nullable=True),
        Field("rating", TEXT, nullable=True),
        Field("length", INT, nullable=True),
        Field("rental_duration", INT, nullable=True),
        Field("rental_rate", MONEY, nullable=True),
        Field("replacement_cost", MONEY, nullable=True),
        Field("category", TEXT, nullable=True),
    ),
    primary_key=("film_key",),
    unique_keys=(("film_id",),),
)

DIM_ACTOR = Table(
    "dim_actor",
    (
        Field("actor_key", BIGINT),
        Field("actor_id", BIGINT),
        Field("first_name", TEXT),
        Field("last_name", TEXT),
    ),
    primary_key=("actor_key",),
    unique_keys=(("actor_id",),),
)

DIM_STORE = Table(
    "dim_store",
    (
        Field("store_key", BIGINT),
        Field("store_id", BIGINT),
        Field("address", TEXT, nullable=True),
        Field("city", TEXT, nullable=True),
        Field("country", TEXT, nullable=True),
        Field("manager_name", TEXT, nullable=True),
    ),
    primary_key=("store_key",),
    unique_keys=(("store_id",),),
)

DIM_CATEGORY = Table(
    "dim_category",
    (
        Field("category_key", BIGINT),
        Field("category_id", BIGINT),
        Field("category_name", TEXT),
    ),
    primary_key=("category_key",),
    unique_keys=(("category_id",),),
)

FACT_RENTAL = Table(
    "fact_rental",
    (
        Field("rental_key", BIGINT),
        Field("rental_id", BIGINT),
        Field("rental_date_id", INT),
        Field("return_date_id", INT, nullable=True),
        Field("customer_key", BIGINT),
        Field("film_key", BIGINT),
        Field("store_key", BIGINT),
        Field("days_rented", INT, nullable=True),
        Field("rental_rate", MONEY, nullable=True),
    ),
    primary_key=("rental_key",),
    unique_keys=(("rental_id",),),
    foreign_keys=(
        _CUSTOMER,
        _FILM,
        _STORE,
        ForeignKey("rental_date_id", "dim_date"),
        ForeignKey("return_date_id", "dim_date"),
    ),
    partitioning=partition_by_month("rental_date_id", "{} div 100"),
    sorted_by="rental_id",
)

FACT_PAYMENT = Table(
    "fact_payment",
    (
        Field("payment_key", BIGINT),
        Field("payment_id", BIGINT),
        Field("payment_date_id", INT),
        Field("customer_key", BIGINT),
        Field("rental_key", BIGINT, nullable=True),
        Field("amount", MONEY),
        # Natural key, kept even if the rental is not loaded yet so a later load can link it.
        Field("rental_id", BIGINT, nullable=True),
    ),
    primary_key=("payment_key",),
    unique_keys=(("payment_id",),),
    foreign_keys=(
        _CUSTOMER,
        ForeignKey("rental_key", "fact_rental"),
        ForeignKey("payment_date_id", "dim_date"),
    ),
    partitioning=partition_by_month("payment_date_id", "{} div 100"),
    sorted_by="rental_id",
)

FACT_FILM_ACTOR = Table(
    "fact_film_actor",
    (Field("film_key", BIGINT), Field("actor_key", BIGINT)),
    primary_key=("film_key", "actor_key"),
    foreign_keys=(_FILM, ForeignKey("actor_key", "dim_actor")),
)

AGG_RENTAL = Table(
    "agg_rental_by_film_store_month",
    (
        Field("year_month", INT),
        Field("film_key", BIGINT),
        Field("store_key", BIGINT),
        Field("rental_count", BIGINT, nullable=True, default=0),
        Field("revenue", TOTAL, nullable=True, default=0),
        Field("avg_rental_days", TOTAL, nullable=True, default=0),
    ),
    primary_key=("year_month", "film_key", "store_key"),
    foreign_keys=(_FILM, _STORE),
    partitioning=partition_by_month("year_month"),
)

AGG_PAYMENT = Table(
    "agg_payment_by_customer_month",
    (
        Field("year_month", INT),
        Field("customer_key", BIGINT),
        Field("total_payments", BIGINT, nullable=True, default=0),
        Field("total_amount", TOTAL, nullable=True, default=0),
        Field("avg_payment", TOTAL, nullable=True, default=0),
    ),
    primary_key=("year_month", "customer_key"),
    foreign_keys=(_CUSTOMER,),
    partitioning=partition_by_month("year_month"),
)

STAR_TABLES = index_by_name(
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_FILM,
    DIM_ACTOR,
    DIM_STORE,
    DIM_CATEGORY,
    FACT_RENTAL,
    FACT_PAYMENT,
    FACT_FILM_ACTOR,
    AGG_RENTAL,
    AGG_PAYMENT,
)

# Display name of each table in the row-count report.
TABLE_LABELS = {
    "dim_date": "Date Dimension",
    "dim_customer": "Customer Dimension",
    "dim_film": "Film Dimension",
    "dim_actor": "Actor Dimension",
    "dim_store": "Store Dimension",
    "dim_category": "Category Dimension",
    "fact_rental": "Rental Facts",
    "fact_payment": "Payment Facts",
    "fact_film_actor": "Film-Actor Facts",
    "agg_rental_by_film_store_month": "Rental Aggregation",
    "agg_payment_by_customer_month": "Payment Aggregation",
}
