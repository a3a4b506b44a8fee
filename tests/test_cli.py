"""Test the command-line interface."""

from datetime import date
from decimal import Decimal

from reelmart import cli
from reelmart.sources.releases import Release
from tests.comparison import collect_sorted_rows


def test_options_are_parsed_as_job_parameter_types():
    parse = cli.build_parser().parse_args
    options = parse(
        ["rewards_report", "shop", "--as-of", "2005-06-15", "--min-amount", "5.10"]
    )
    assert (options.as_of, options.min_purchases) == (date(2005, 6, 15), 4)
    assert options.min_amount == Decimal("5.10")
    assert parse(["search_film_text", "shop", "--terms", "a", "b"]).terms == ["a", "b"]
    assert parse(["star_full_refresh", "shop", "--corrected"]).corrected is True
    assert parse(["film_in_stock", "shop", "--film-id", "7"]).film_id == 7


def test_job_publishes_to_target_dir_and_prints_result(
    spark, corner_shop, target, capsys
):
    cli.main(["dim_actor", corner_shop, "--target-dir", target])
    assert "MARY ANN" in capsys.readouterr().out
    assert Release(spark, target)["dim_actor"].count() == 3


def test_sql_command_writes_result_to_parquet(spark, corner_shop, target):
    query = (
        "SELECT customer_name FROM vw_customer_lifetime_value WHERE lifetime_value > 10"
    )
    cli.main(["sql", corner_shop, query, "--output", target])
    assert collect_sorted_rows(spark.read.parquet(target)) == [("ANN LEE",)]
