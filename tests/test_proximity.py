"""WKB point parsing, and nearest-store search checked against brute force."""

import math
import random
import struct

import pytest
from pyspark.sql.functions import col

from reelmart.analytics import jobs, proximity
from reelmart.functions.geometry import wkb_coordinate
from tests.comparison import collect_sorted_rows
from tests.shops import rows


def encode_wkb_point(x: float, y: float, byte_order: str = "<", kind: int = 1) -> bytes:
    return struct.pack(f"{byte_order}BIdd", byte_order == "<", kind, x, y)


def test_wkb_coordinates_parse_exactly_and_invalid_input_returns_null(spark):
    values = [0.0, -1.5, math.pi, 5e-324, -2.2e-308, 1.7976931348623157e308]
    valid_points = [
        encode_wkb_point(value, -value, byte_order)
        for value in values
        for byte_order in "<>"
    ]
    # These locations are deliberately malformed.
    invalid_points = [
        None,
        b"",
        encode_wkb_point(1, 1) + b"x",
        encode_wkb_point(1, 1, kind=2),
        encode_wkb_point(math.nan, -math.inf),
    ]
    locations_df = spark.createDataFrame(
        list(enumerate(valid_points + invalid_points)), "id int, location binary"
    )
    parsed_df = locations_df.select(
        "id", *(wkb_coordinate(col("location"), axis) for axis in (0, 1))
    )
    expected = [(value, -value) for value in values for _ in "<>"] + [
        (None, None)
    ] * len(invalid_points)
    assert [row[1:] for row in sorted(parsed_df.collect())] == expected


def test_nearest_stores_match_brute_force_across_blocks(spark, make_shop, monkeypatch):
    monkeypatch.setattr(proximity, "STORES_PER_BLOCK", 4)
    rng = random.Random(0)
    points = {
        address_id: (rng.randint(-4, 4), rng.randint(-4, 4)) for address_id in range(40)
    }
    addresses = [
        (address_id, encode_wkb_point(*point)) for address_id, point in points.items()
    ] + [(40, b"")]
    customers = [(n, n, 45 - n) for n in range(42)]
    source_dir = make_shop(
        addresses=rows("address_id location", *addresses),
        stores=rows("store_id address_id", *((n, n) for n in range(25, 42))),
        rental_customers=rows("customer_id address_id store_id", *customers),
    )
    actual = collect_sorted_rows(jobs.customer_nearest_store(spark, source_dir))
    assert actual[40:] == [(40, 5, None, None, None), (41, 4, None, None, None)]
    for customer_id, home_store_id, nearest_store_id, distance, home_distance in actual[
        :40
    ]:
        distances = {
            store_id: math.dist(points[customer_id], points[store_id])
            for store_id in range(25, 40)
        }
        assert nearest_store_id == min(distances, key=distances.get)
        assert (distance, home_distance) == pytest.approx(
            (distances[nearest_store_id], distances.get(home_store_id))
        )


def test_all_customers_are_returned_when_no_store_has_a_location(spark, corner_shop):
    actual = collect_sorted_rows(jobs.customer_nearest_store(spark, corner_shop))
    assert actual == [
        (customer_id, 1, None, None, None) for customer_id in (1, 2, 3, 4)
    ]
