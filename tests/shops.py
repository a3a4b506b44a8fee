"""Small shop datasets for the tests. All names, addresses, emails and passwords are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart.model.normalized import EXPORT_FILES
from reelmart.model.shop import SHOP_TABLES
from reelmart.model.tables import (
    BIGINT,
    BINARY,
    BOOLEAN,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    Field,
    Table,
)

Rows = list[dict]

ALL_FILES = SHOP_TABLES | EXPORT_FILES

_DEFAULTS_BY_TYPE = {
    BIGINT: 1,
    BINARY: b"",
    BOOLEAN: True,
    INT: 3,
    MONEY: "1.00",
    TEXT: "x",
    TIMESTAMP_NTZ: "2005-01-01",
}


def rows(columns: str, *values: tuple) -> Rows:
    """Build rows from column names and value tuples. Timestamps and amounts may be strings."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def write_rows(path: Path, table: Table, records: Iterable[dict]) -> None:
    """Write one Parquet file. Omitted columns are null, or get a default if they are required."""
    full_records = [
        {field.name: _value(field, row) for field in table.fields} for row in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(full_records, to_arrow_schema(table.schema)), path
    )


def write_shop(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    for name, table in ALL_FILES.items():
        write_rows(output_dir / f"{name}.parquet", table, tables.get(name, []))
    return str(output_dir)


def read_rows(source_dir: str | Path, table_name: str) -> Rows:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def _value(field: Field, row: dict) -> object:
    value = row.get(
        field.name, None if field.nullable else _DEFAULTS_BY_TYPE[field.dtype]
    )
    if isinstance(value, str) and field.dtype == TIMESTAMP_NTZ:
        return datetime.fromisoformat(value)
    if isinstance(value, str) and field.dtype == MONEY:
        return Decimal(value)
    return value


def make_minimal_shop() -> dict[str, Rows]:
    """Build a shop with four rentals and five payments, so every report can be checked by hand."""
    action = {"category_id": 1, "name": "Action"}
    drama = {"category_id": 2, "name": "Drama"}
    return {
        "addresses": rows(
            "address_id city country",
            (1, "Aurora", "Canada"),
            (2, "Bright", "Australia"),
        ),
        "stores": rows(
            "store_id manager_staff_id address_id", (1, 1, 1), (2, 2, 2), (3, 3, 2)
        ),
        "staff": rows(
            "staff_id first_name last_name store_id",
            (1, "EVA", "ONE", 1),
            (2, "IAN", "TWO", 2),
            (3, "UMA", "THREE", 3),
        ),
        "rental_customers": rows(
            "customer_id first_name last_name active",
            (1, "ANN", "LEE", True),
            (2, "BO", "KIM", False),
            (3, "CY", "RAO", True),
            (4, "DI", "FOX", True),
        ),
        "films": rows(
            "film_id title description rental_duration rental_rate categories",
            (1, "ALPHA", "a", 3, "2.99", [drama, action]),
            (2, "BETA", "b", 5, "0.99", [drama]),
            (3, "GAMMA", None, 3, "4.99", None),
        ),
        "actors": rows(
            "actor_id first_name last_name",
            (1, "MARY ANN", "DOE"),
            (2, "JO", "ROE"),
            (3, "AL", "POE"),
        ),
        "film_actors": rows("actor_id film_id", (1, 1), (1, 2), (2, 1)),
        "inventory": rows(
            "inventory_id film_id store_id",
            (1, 1, 1),
            (2, 1, 1),
            (3, 1, 2),
            (4, 2, 1),
            (5, 3, 2),
        ),
        "rentals": rows(
            "rental_id rental_date inventory_id customer_id return_date",
            (1, "2005-05-28 23:50", 1, 1, "2005-06-02 00:10"),
            (2, "2005-05-30 10:00", 2, 1, None),
            (3, "2005-06-01 09:00", 3, 2, "2005-06-04 09:00"),
            (4, "2005-07-10 12:00", 4, 2, None),
        ),
        "payments": rows(
            "payment_id payment_date rental_id customer_id amount",
            (1, "2005-05-28 23:50", 1, 1, "2.99"),
            (2, "2005-06-02 00:10", 1, 1, "2.00"),
            (3, "2005-05-30 10:00", 2, 1, "2.99"),
            (4, "2005-07-10 12:00", 4, 2, "0.99"),
            (5, "2005-05-31 23:59", None, 3, "1.50"),
        ),
        "film_changes": rows(
            "seq op old_film_id old_title old_description new_film_id new_title new_description",
            (1, "insert", None, None, None, 4, "DELTA", "d"),
            (2, "update", 4, "DELTA", "d", 5, "DELTA", "d"),
            (3, "update", 1, "ALPHA", "a", 1, "ALPHA II", "a"),
            (4, "update", 3, "GAMMA", None, 3, "GAMMA", "g"),
            (5, "delete", 2, "BETA", "b", None, None, None),
        ),
    }


# The jobs' default cutoffs, plus timestamps that are skipped or repeated at DST transitions.
_EDGE_CASE_TIMESTAMPS = (
    "2023-07-01",
    "2024-01-01",
    "2024-03-10 02:30",
    "2024-06-01",
    "2024-06-30 23:59:59",
    "2024-07-01",
    "2024-10-01",
    "2024-11-03 01:30",
    "2024-12-01",
    "2025-01-01",
)
_CATEGORIES = (
    (1, "Heist"),
    (2, "Heist"),
    (2, "heist"),
    (3, "Été"),
    (4, "ete"),
    (5, "ete "),
    (6, ""),
    (None, "Farce"),
    (7, None),
)
_NAMES = (
    "ULA MIR",
    " ula mir",
    "Ula Mir ",
    "",
    "ÉLO",
    "élo",
    "Жан",
    "🎬",
    "ｚ",
    "N" * 46,
)
_AMOUNTS = (
    "2.99",
    "2.99",
    "2.99",
    "4.00",
    "0.00",
    "-1.01",
    "0.01",
    "999.99",
    "-1000.00",
)


def awkward_shop(seed: int) -> dict[str, Rows]:
    """Generate random edge-case rows that satisfy only primary key and NOT NULL constraints.

    The data includes int64 boundary IDs, orphaned foreign keys, a hot key with a third of the
    rows, tied timestamps, timestamps on cutoffs, and deliberately malformed strings and arrays.
    """
    rng = _Dice(seed)
    pick = rng.choice
    address_ids = rng.ids(8)
    store_ids = rng.ids(6)
    staff_ids = rng.ids(6)
    customer_ids = rng.ids(40)
    film_ids = rng.ids(25)
    actor_ids = rng.ids(40)
    inventory_ids = rng.ids(50)
    rental_ids = rng.ids(600)
    texts = (
        None,
        "",
        "Harbor\tlantern, HARBORS!",
        "harbor-ÉTÉ 42",
        "海灯 lantern\nlantern",
        "a_b",
    )
    emails = (None, None, "", " ", "A@shop.example", " a@SHOP.example", "e" * 51)
    category_entries = [None, *rows("category_id name", *_CATEGORIES)]

    def make_person() -> dict:
        return {
            "first_name": pick(_NAMES),
            "last_name": pick(_NAMES),
            "email": pick((*emails, *(f"{n}@shop.example" for n in range(20)))),
            "store_id": rng.reference(store_ids),
            "address_id": rng.reference(address_ids),
            "active": rng.random() < 0.6,
            "create_date": rng.time(),
        }

    def make_film(film_id: int) -> dict:
        return {
            "film_id": film_id,
            "title": pick((*texts[1:], "T" * 129)),
            "description": pick(texts),
            "release_year": pick((None, 1900, 1901, 2155, 2156)),
            "language_name": pick((None, "Faloric", "L" * 21)),
            "rental_duration": pick((0, 3, 3, 7, 256, -2, 2**31 - 1)),
            "rental_rate": pick(("0.99", "4.99", "4.99", "100.00", "-20.00")),
            "length": pick((None, -1, 0, 65535, 65536)),
            "replacement_cost": pick(_AMOUNTS),
            "rating": pick((None, "G", "pg", "NC-17")),
            "special_features": pick(
                (None, [], [None], ["Trailers", None], ["x", "y", None])
            ),
            "categories": pick(
                (None, *(rng.choices(category_entries, k=size) for size in range(5)))
            ),
        }

    checkouts = [
        (rng.time(), rng.reference(customer_ids), rng.reference(staff_ids))
        for _ in range(250)
    ]
    rental_rows = []
    for rental_id in rental_ids:
        rented_at, customer_id, staff_id = pick(checkouts)
        return_dates = [
            rented_at + timedelta(hours=hours)
            for hours in (-30, 0, 1, 47, 100, 170, 900)
        ]
        rental_rows.append(
            {
                "rental_id": rental_id,
                "rental_date": rented_at,
                "inventory_id": rng.reference(inventory_ids),
                "customer_id": customer_id,
                "return_date": pick(
                    [None, *(t for t in return_dates if t.year < 2025)]
                ),
                "staff_id": staff_id,
                "last_update": rng.time(),
            }
        )

    charges = [
        (
            rng.reference(customer_ids),
            pick((None, *[rng.reference(rental_ids)] * 6)),
            rng.time(),
        )
        for _ in range(300)
    ]
    payment_rows = []
    for payment_id in rng.ids(800):
        customer_id, rental_id, paid_at = pick(charges)
        payment_rows.append(
            {
                "payment_id": payment_id,
                "customer_id": customer_id,
                "staff_id": rng.reference(staff_ids),
                "rental_id": rental_id,
                "amount": pick(_AMOUNTS),
                "payment_date": paid_at
                + timedelta(seconds=pick((0, 0, 120, 120.000001))),
                "last_update": pick((None, rng.time(), rng.time())),
            }
        )

    film_changes = []
    for seq in rng.ids(90):
        old_id = pick((None, 77, 78, *film_ids[:12]))
        old_title = pick(texts[1:])
        old_description = pick(texts)
        change = {
            "seq": seq,
            "changed_at": rng.time(),
            "op": pick(("update",) * 6 + ("insert", "delete", "UPDATE")),
            "old_film_id": old_id,
            "old_title": old_title,
            "old_description": old_description,
            "new_film_id": pick((old_id, old_id, pick((None, 77, 78, *film_ids[:12])))),
            "new_title": pick((old_title, old_title, old_title.upper(), None)),
            "new_description": pick((old_description, None, pick(texts))),
        }
        film_changes += [change] * pick((1, 1, 1, 3))

    customers_by_id = {customer_id: make_person() for customer_id in customer_ids}
    variants = [make_person() for _ in range(4)] + [make_person() | {"store_id": None}]
    customer_updates = []
    for seq in rng.ids(150):
        customer_id = pick(
            (rng.reference(customer_ids), rng.reference(customer_ids), rng.randrange(6))
        )
        attributes = pick(
            (customers_by_id.get(customer_id, variants[0]), pick(variants))
        )
        update = {
            "seq": seq,
            "changed_at": rng.time(),
            "customer_id": customer_id,
        } | attributes
        customer_updates += [update] * pick((1, 1, 1, 2))

    tables = {
        "addresses": [
            {
                "address_id": address_id,
                "address": pick(("1 Main", "", "A" * 51)),
                "city": pick((None, "Aurora", "Aurora", "aurora", "")),
                "country": pick(
                    (None, "all", "(unknown)", "Canada", "Canada", "canada")
                ),
                "postal_code": pick((None, "", "1" * 11)),
            }
            for address_id in address_ids
        ],
        "stores": rows(
            "store_id manager_staff_id address_id",
            *(
                (store_id, rng.reference(staff_ids), rng.reference(address_ids))
                for store_id in store_ids
            ),
        ),
        "staff": [
            make_person() | {"staff_id": staff_id, "password": pick((None, "p" * 41))}
            for staff_id in staff_ids
        ],
        "rental_customers": [
            attributes
            | {"customer_id": customer_id, "last_update": pick((None, rng.time()))}
            for customer_id, attributes in customers_by_id.items()
        ],
        "films": [make_film(film_id) for film_id in film_ids],
        "actors": [make_person() | {"actor_id": actor_id} for actor_id in actor_ids],
        "film_actors": rows(
            "actor_id film_id",
            *sorted(
                {(rng.reference(actor_ids), rng.reference(film_ids)) for _ in range(60)}
            ),
        ),
        "inventory": rows(
            "inventory_id film_id store_id",
            *(
                (inventory_id, rng.reference(film_ids), rng.reference(store_ids))
                for inventory_id in inventory_ids
            ),
        ),
        "rentals": rental_rows,
        "payments": payment_rows,
        "film_changes": film_changes,
        "customer_updates": customer_updates,
    }
    tables = {
        name: rng.sample(records, len(records)) for name, records in tables.items()
    }
    return tables | _make_normalized_export(tables, rng)


def _make_normalized_export(
    tables: Mapping[str, Rows], rng: "_Dice"
) -> dict[str, Rows]:
    """Generate lookups with spelling variants, and the addresses and films that reference them."""
    ids = rng.ids(40)
    kinds = "countries", "cities", "languages", "categories", "Cities"
    ids_by_kind = {kind: ids[offset::5] for offset, kind in enumerate(kinds)}
    country_ids, city_ids, language_ids, category_ids, _ = ids_by_kind.values()
    spellings = ("Été", "ETE", "ete", "ete ", "e-te", "Farce")
    film_ids = [film["film_id"] for film in tables["films"]]
    pairs = {(rng.reference(film_ids), rng.reference(category_ids)) for _ in range(70)}
    return {
        "lookups": [
            {
                "lookup_id": lookup_id,
                "kind": kind,
                "name": rng.choice(spellings),
                "country_id": rng.choice((None, *[rng.reference(country_ids)] * 4)),
            }
            for kind, lookup_ids in ids_by_kind.items()
            for lookup_id in lookup_ids
        ],
        "address_rows": [
            row | {"city_id": rng.reference(city_ids)} for row in tables["addresses"]
        ],
        "film_rows": [
            row
            | {"language_id": rng.reference(language_ids)}
            | {
                "original_language_id": rng.choice(
                    (None, None, rng.reference(language_ids))
                )
            }
            for row in tables["films"]
        ],
        "film_categories": rows("film_id category_id", *sorted(pairs)),
    }


class _Dice(random.Random):
    def ids(self, count: int) -> list[int]:
        unique_ids = [
            0,
            -(2**63),
            2**63 - 1,
            2**53 + 1,
            *self.sample(range(100, 10**6), count - 4),
        ]
        return self.sample(unique_ids, count)

    def reference(self, ids: list[int]) -> int:
        """Sample a foreign key: ids[0] a third of the time, sometimes an orphan, never ids[-1]."""
        return self.choices(
            [ids[0], self.choice(ids[:-1]), self.randint(-9, -7)], [33, 60, 7]
        )[0]

    def time(self) -> datetime:
        boundary = datetime.fromisoformat(self.choice(_EDGE_CASE_TIMESTAMPS))
        offset = timedelta(hours=self.randint(-1000, 1000))
        return boundary + self.choice(
            (offset, offset, timedelta(microseconds=self.randint(-1, 1)))
        )
