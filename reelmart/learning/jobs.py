"""Jobs that train a model and return its predictions, with actual outcomes where available."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.learning.categories import suggest_categories
from reelmart.learning.churn import predict_churn
from reelmart.learning.demand import forecast_demand
from reelmart.learning.lateness import predict_late_returns
from reelmart.learning.recommendations import recommend_films
from reelmart.learning.segments import segment_customers_by_taste
from reelmart.sources.shop import Shop


def film_recommendations(
    spark: SparkSession, source_dir: str, cut_off: date = date(2024, 10, 1), k: int = 10
) -> DataFrame:
    """Recommend unseen films to each customer based on their rentals before `cut_off`."""
    return recommend_films(Shop.from_folder(spark, source_dir), cut_off, k)


def late_return_model(
    spark: SparkSession, source_dir: str, cut_off: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the late-return probability at checkout for rentals on or after `cut_off`."""
    return predict_late_returns(Shop.from_folder(spark, source_dir), cut_off)


def customer_churn_model(
    spark: SparkSession,
    source_dir: str,
    cut_off: date = date(2024, 10, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each customer's probability of not renting in the `horizon_days` from `cut_off`."""
    return predict_churn(Shop.from_folder(spark, source_dir), cut_off, horizon_days)


def store_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 12, 1),
    days: int = 28,
) -> DataFrame:
    """Forecast each store's daily rentals from the history before `first_day`."""
    return forecast_demand(Shop.from_folder(spark, source_dir), first_day, days)


def customer_taste_segments(
    spark: SparkSession, source_dir: str, segments: int = 8
) -> DataFrame:
    """Cluster customers by the categories they rent."""
    return segment_customers_by_taste(Shop.from_folder(spark, source_dir), segments)


def film_category_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a category for each film from its text so that category reports cover every film."""
    return suggest_categories(Shop.from_folder(spark, source_dir).films)
