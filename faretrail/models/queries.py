"""Entry points that run the models with default settings on a store or any other folder of tables."""

import logging
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from faretrail.models import predictions, search_rates, shapes, tariffs, trends
from faretrail.scratch import new_scratch_path
from faretrail.settings import LOCAL_ZONE
from faretrail.sources.schemas import JOURNEYS, OFFERS, ROUTES
from faretrail.sources.tables import read_tables
from faretrail.sources.versions import publish

log = logging.getLogger(__name__)

FORECAST_CUTOFF = datetime(2026, 7, 25, tzinfo=ZoneInfo(LOCAL_ZONE))
RISE_CUTOFF = datetime(2026, 7, 6, tzinfo=ZoneInfo(LOCAL_ZONE))


def route_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how fast each route's fares rise as departure approaches."""
    return trends.fit_route_price_trend(*read_tables(spark, folder, OFFERS, JOURNEYS))


def fare_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted fare for each route, lead week and weekday."""
    return trends.fit_fare_factor_model(*read_tables(spark, folder, OFFERS, JOURNEYS))


def fare_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast final fares for held-out journeys and log the forecast error."""
    forecasts = predictions.fare_forecast(
        *read_tables(spark, folder, OFFERS, JOURNEYS), cutoff
    )
    log.info(
        "Held-out forecast error: %s",
        predictions.evaluate_forecasts(forecasts).first().asDict(),
    )
    return forecasts


def price_rise_classifier(
    spark: SparkSession, folder: str, cutoff: datetime = RISE_CUTOFF
) -> DataFrame:
    """Predict the probability of a price rise at the next observation for held-out offers and log the AUC."""
    probabilities = predictions.rise_probabilities(
        *read_tables(spark, folder, OFFERS, JOURNEYS), cutoff
    )
    log.info(
        "Held-out rise score: %s",
        predictions.evaluate_rise_predictions(probabilities).first().asDict(),
    )
    return probabilities


def similar_price_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Find each journey's five nearest neighbours by price curve shape."""
    return shapes.find_similar_curves(
        shapes.curve_shapes(*read_tables(spark, folder, OFFERS, JOURNEYS))
    )


def price_curve_clusters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster journeys by price curve shape and write the cluster profiles to `output`."""
    clustered = shapes.cluster_shapes(
        shapes.curve_shapes(*read_tables(spark, folder, OFFERS, JOURNEYS))
    )
    profiles = publish(
        shapes.cluster_profiles(clustered),
        output or new_scratch_path(spark, "cluster_profiles"),
    )
    return shapes.compute_centroid_distances(clustered, profiles)


def tariff_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sales campaigns and tariff changes in the fare history."""
    return tariffs.detect_tariff_changes(*read_tables(spark, folder, OFFERS, JOURNEYS))


def search_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fare change rate and recommended search frequency for each route and travel date."""
    rates = search_rates.estimate_change_rates(
        *read_tables(spark, folder, OFFERS, JOURNEYS, ROUTES)
    )
    return search_rates.allocate_search_frequencies(rates)


def adaptive_search_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule the next day's searches within a rate limit of one request per second."""
    return search_rates.build_search_schedule(search_frequencies(spark, folder))


def search_schedule_backtest(
    spark: SparkSession, folder: str, cutoff: datetime = RISE_CUTOFF
) -> DataFrame:
    """Compare how many held-out price changes the adaptive schedule and an equal-cost uniform one detect."""
    return search_rates.backtest(
        *read_tables(spark, folder, OFFERS, JOURNEYS, ROUTES),
        cutoff,
        search_rates.RequestBudget()
    )
