"""Expose the reports and routines as Spark SQL views and functions.

Routines are SQL UDFs. Spark inlines them and rewrites per-row calls as a single join, so
`SELECT get_customer_balance(id, ...) FROM customer_list` scans the ledger once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date, trunc

from reelmart.plans.report_publishing import build_reports
from reelmart.reports import listings, sales
from reelmart.routines import accounts, rewards, stock
from reelmart.sources.shop import Shop
from reelmart.warehouse.star import Star

# A balance sums the daily totals of completed days and the same-day entries up to `effective_at`.
# The function arguments are joined to these postings because comparing them in a WHERE clause would
# produce a nested loop join.
BALANCE_FUNCTION = """
get_customer_balance(account BIGINT, effective_at TIMESTAMP_NTZ) RETURNS DECIMAL(22, 2)
RETURN SELECT zeroifnull(sum(posting.owed))
       FROM (SELECT account AS asked_for, effective_at AS cut_off,
                    explode(array(NULL, to_date(effective_at))) AS open_day) AS request
       JOIN reelmart_postings AS posting
         ON posting.customer_id = request.asked_for AND posting.open_day <=> request.open_day
        AND posting.posted_at <= request.cut_off
"""

IN_STOCK_FUNCTION = """
inventory_in_stock(copy_id BIGINT) RETURNS BOOLEAN
RETURN SELECT count(*) = 0 FROM reelmart_copies WHERE inventory_id = copy_id AND NOT in_stock
"""

HELD_BY_CUSTOMER_FUNCTION = """
inventory_held_by_customer(copy_id BIGINT) RETURNS BIGINT
RETURN SELECT max(customer_id) FROM reelmart_copies WHERE inventory_id = copy_id
"""

AVAILABLE_COPIES_FUNCTION = """
film_in_stock(film BIGINT, store BIGINT) RETURNS TABLE (inventory_id BIGINT)
RETURN SELECT inventory_id FROM reelmart_copies
       WHERE in_stock AND film_id = film AND store_id = store
"""

RENTED_COPIES_FUNCTION = """
film_not_in_stock(film BIGINT, store BIGINT) RETURNS TABLE (inventory_id BIGINT)
RETURN SELECT inventory_id FROM reelmart_copies
       WHERE NOT in_stock AND film_id = film AND store_id = store
"""

# Arguments are validated in separate UNION branches so the checks run for months without payments.
REWARDS_FUNCTION = f"""
rewards_report(min_purchases INT, min_amount DECIMAL(22, 2), as_of DATE DEFAULT current_date())
RETURNS TABLE
RETURN SELECT * FROM reelmart_customers
       LEFT SEMI JOIN (
           SELECT customer_id FROM reelmart_monthly_spending
           WHERE month_start = add_months(trunc(as_of, 'month'), -1)
             AND purchases > min_purchases AND spent > min_amount
           UNION ALL SELECT raise_error('{rewards.ZERO_PURCHASES_MESSAGE}') WHERE min_purchases = 0
           UNION ALL SELECT raise_error('{rewards.ZERO_AMOUNT_MESSAGE}') WHERE min_amount = 0
       ) USING (customer_id)
"""

AVAILABLE_COUNT_FUNCTION = """
film_in_stock_count(film BIGINT, store BIGINT) RETURNS BIGINT
RETURN SELECT count(*) FROM reelmart_copies WHERE in_stock AND film_id = film AND store_id = store
"""

RENTED_COUNT_FUNCTION = """
film_not_in_stock_count(film BIGINT, store BIGINT) RETURNS BIGINT
RETURN SELECT count(*) FROM reelmart_copies
       WHERE NOT in_stock AND film_id = film AND store_id = store
"""

# Unlike `rewards_report`, the count includes payers with no customer record.
REWARDS_COUNT_FUNCTION = f"""
rewards_report_count(
    min_purchases INT, min_amount DECIMAL(22, 2), as_of DATE DEFAULT current_date()
) RETURNS BIGINT
RETURN CASE
    WHEN min_purchases = 0 THEN raise_error('{rewards.ZERO_PURCHASES_MESSAGE}')
    WHEN min_amount = 0 THEN raise_error('{rewards.ZERO_AMOUNT_MESSAGE}')
    ELSE (SELECT count(*)
          FROM (SELECT as_of AS day, min_purchases AS times, min_amount AS amount) AS request
          JOIN reelmart_monthly_spending
            ON month_start = add_months(trunc(request.day, 'month'), -1)
           AND purchases > request.times AND spent > request.amount)
END
"""

ROUTINES = (
    BALANCE_FUNCTION,
    IN_STOCK_FUNCTION,
    HELD_BY_CUSTOMER_FUNCTION,
    AVAILABLE_COPIES_FUNCTION,
    RENTED_COPIES_FUNCTION,
    REWARDS_FUNCTION,
)
COUNT_FUNCTIONS = (
    AVAILABLE_COUNT_FUNCTION,
    RENTED_COUNT_FUNCTION,
    REWARDS_COUNT_FUNCTION,
)


def register_sql(shop: Shop, star: Star) -> None:
    """Create or replace twelve temporary views and nine functions in the shop's Spark session.

    Source data is not evaluated until a query runs. Views prefixed with `reelmart_` are internal
    helpers for the functions.
    """
    register_count_functions(shop)
    views = {
        "reelmart_postings": accounts.postings(shop),
        "reelmart_customers": shop.rental_customers,
    }
    _register_views_and_functions(
        shop, views | _report_views(shop, star.deferred()), ROUTINES
    )


def register_count_functions(shop: Shop) -> None:
    """Register just the three count functions, which need only inventory, rentals and payments."""
    month_start = trunc(to_date("payment_date"), "month").alias("month_start")
    spending_df = shop.payments.groupBy("customer_id", month_start).agg(
        count("*").alias("purchases"), F.sum("amount").alias("spent")
    )
    views = {
        "reelmart_copies": stock.copy_status(shop),
        "reelmart_monthly_spending": spending_df,
    }
    _register_views_and_functions(shop, views, COUNT_FUNCTIONS)


def _register_views_and_functions(
    shop: Shop, views: dict[str, DataFrame], functions: tuple[str, ...]
) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for definition in functions:
        shop.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def _report_views(shop: Shop, star: Star) -> dict[str, DataFrame]:
    return {
        "customer_list": listings.customer_list(shop),
        "staff_list": listings.staff_list(shop),
        "film_list": listings.film_list(shop),
        "nicer_but_slower_film_list": listings.film_list(shop, readable_names=True),
        "actor_info": listings.actor_info(shop),
        "sales_by_store": sales.sales_by_store(shop),
        "sales_by_film_category": sales.sales_by_film_category(shop),
        **{f"vw_{name}": report for name, report in build_reports(star).items()},
    }
