"""Test models against brute-force references, held-out data and synthetic histories with injected effects."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faretrail.crosscheck import load_sql
from faretrail.models import predictions, queries, search_rates, shapes, tariffs
from faretrail.settings import DEFAULT_RULES
from faretrail.sources.schemas import JOURNEYS, OFFERS, ROUTES
from faretrail.sources.tables import read_tables
from faretrail.sources.versions import read_latest_version
from tests.building import make_df, records, tuples, utc
from tests.comparing import assert_tables_equal, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_folder", "odd_folder"]
)


def run_reference_sql(data_dir, query_name):
    return run_sql(data_dir, load_sql(query_name))


def expected_curve_shapes(data_dir):
    return {
        row["journey_id"]: np.array(row["shape"])
        for row in run_reference_sql(data_dir, "curve_shapes").to_pylist()
    }


@parametrize_datasets
def test_fare_factor_model_matches_least_squares_fit(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    fares_pdf = (
        run_reference_sql(data_dir, "observed_fares")
        .to_pandas()
        .query("0 <= days_in_advance <= 70")
    )
    fares_pdf = fares_pdf.assign(weekday=fares_pdf.local_departure.dt.dayofweek + 1)
    factor_cols = ["route_id", "lead_week", "weekday"]
    design_matrix = pd.get_dummies(
        fares_pdf[factor_cols], columns=factor_cols
    ).to_numpy(float)
    fares_pdf["fitted"] = np.exp(
        design_matrix
        @ np.linalg.lstsq(design_matrix, np.log(fares_pdf.price), rcond=1e-10)[0]
    )
    expected = (
        fares_pdf.groupby(factor_cols)
        .fitted.agg(["size", "first"])
        .reset_index()
        .to_numpy()
    )
    np.testing.assert_allclose(
        tuples(queries.fare_factor_model(spark, data_dir)), expected, rtol=1e-9
    )


@parametrize_datasets
def test_predictions_cover_exactly_the_held_out_offers(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    forecasts_df = queries.fare_forecast(spark, data_dir)
    assert_tables_equal(
        forecasts_df.drop("predicted_price"),
        run_reference_sql(data_dir, "forecast_examples"),
    )
    assert all(
        0 < price < np.inf for (price,) in tuples(forecasts_df, "predicted_price")
    )

    probabilities_df = queries.price_rise_classifier(spark, data_dir)
    assert_tables_equal(
        probabilities_df.drop("rise_probability"),
        run_reference_sql(data_dir, "rise_examples"),
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in tuples(probabilities_df, "rise_probability")
    )


def test_forecast_outperforms_no_change_baseline(spark, sample_folder):
    forecasts_df = queries.fare_forecast(spark, sample_folder)
    pdf = forecasts_df.toArrow().to_pandas()
    log_rmses = [
        np.sqrt(np.mean(np.log(pdf[prediction_col] / pdf.final_price) ** 2))
        for prediction_col in ("predicted_price", "price")
    ]
    assert log_rmses[0] <= 0.8 * log_rmses[1]
    assert tuples(predictions.evaluate_forecasts(forecasts_df))[0] == pytest.approx(
        (len(pdf), *log_rmses)
    )


def test_price_rise_classifier_meets_auc_threshold(spark, sample_folder):
    probabilities_df = queries.price_rise_classifier(spark, sample_folder)
    pdf = probabilities_df.toArrow().to_pandas()
    margins = np.subtract.outer(
        *(pdf.rise_probability[pdf.rose == label].to_numpy() for label in (True, False))
    )
    auc = np.mean(np.sign(margins)) / 2 + 0.5
    assert auc >= 0.65
    assert tuples(predictions.evaluate_rise_predictions(probabilities_df))[
        0
    ] == pytest.approx((len(pdf), auc), abs=1e-3)


def test_future_data_does_not_leak_into_predictions(spark, sample_folder):
    offers_df, journeys_df = read_tables(spark, sample_folder, OFFERS, JOURNEYS)
    is_future = F.col("scrape_ts") >= utc("2026-07-28")
    perturbed_df = offers_df.withColumn(
        "price", F.when(is_future, F.col("price") * 1.7).otherwise(F.col("price"))
    )
    past_ids_df = offers_df.where(~is_future).select("offer_id")
    for model, cutoff in [
        (predictions.fare_forecast, queries.FORECAST_CUTOFF),
        (predictions.rise_probabilities, queries.RISE_CUTOFF),
    ]:
        prediction_dfs = [
            model(df, journeys_df, cutoff).join(past_ids_df, "offer_id")
            for df in (offers_df, perturbed_df)
        ]
        before, after = (
            tuples(df, "offer_id", df.columns[-1]) for df in prediction_dfs
        )
        assert len(before) > 1000
        np.testing.assert_allclose(before, after, rtol=1e-6)


def test_predictions_fall_back_to_baselines_without_training_data(spark, odd_folder):
    input_dfs = read_tables(spark, odd_folder, OFFERS, JOURNEYS)
    forecasts_df = predictions.fare_forecast(*input_dfs, utc("2000-01-01"))
    assert set(tuples(forecasts_df.selectExpr("predicted_price = price"))) == {(True,)}
    assert set(
        tuples(
            predictions.rise_probabilities(*input_dfs, utc("2000-01-01")),
            "rise_probability",
        )
    ) == {(0.5,)}


@parametrize_datasets
def test_similar_curves_are_the_five_nearest_neighbours(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    shapes_by_id = expected_curve_shapes(data_dir)
    all_shapes = np.array(list(shapes_by_id.values()))
    neighbours_pdf = (
        queries.similar_price_curves(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("neighbour_rank")
    )
    assert set(neighbours_pdf.journey_id) == set(shapes_by_id) and len(shapes_by_id) > 5
    for journey_id, group_pdf in neighbours_pdf.groupby("journey_id"):
        expected_distances = np.sort(
            np.linalg.norm(all_shapes - shapes_by_id[journey_id], axis=1)
        )[1:6]
        recomputed_distances = [
            np.linalg.norm(shapes_by_id[neighbour_id] - shapes_by_id[journey_id])
            for neighbour_id in group_pdf.neighbour_id
        ]
        np.testing.assert_allclose(
            [group_pdf.distance, recomputed_distances],
            [expected_distances, expected_distances],
            atol=1e-7,
        )


def test_clusters_are_compact_and_profiles_are_written(spark, sample_folder, tmp_path):
    shapes_by_id = expected_curve_shapes(sample_folder)
    assignments_pdf = (
        queries.price_curve_clusters(spark, sample_folder, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    points = np.array(
        [shapes_by_id[journey_id] for journey_id in assignments_pdf.journey_id]
    )
    profiles = tuples(read_latest_version(spark, str(tmp_path)))
    assert sorted(assignments_pdf.journey_id) == sorted(shapes_by_id)
    assert [cluster_id for cluster_id, _, _ in profiles] == [0, 1, 2, 3, 4]
    for cluster_id, size, centroid in profiles:
        members = points[assignments_pdf.cluster_id == cluster_id]
        assert (size, centroid) == (
            len(members),
            pytest.approx(members.mean(axis=0), abs=1e-7),
        )

    distances = np.linalg.norm(
        points[:, None] - np.array([centroid for _, _, centroid in profiles]), axis=2
    )
    np.testing.assert_allclose(
        assignments_pdf.distance,
        distances[assignments_pdf.index, assignments_pdf.cluster_id],
        atol=1e-7,
    )
    assert np.mean(distances.argmin(axis=1) == assignments_pdf.cluster_id) >= 0.95
    assert np.sum(assignments_pdf.distance**2) <= 0.6 * np.sum(
        (points - points.mean(axis=0)) ** 2
    )


def test_identical_shapes_form_one_cluster(spark):
    flat_shapes_df = make_df(
        spark,
        {"journey_id": "bigint", "shape": "array<double>"},
        [(n, [0.0] * 6) for n in range(3)],
    )
    assert tuples(shapes.cluster_shapes(flat_shapes_df), "cluster_id") == [(0,)] * 3


FIRST_RUN = utc("2026-05-01 03:00")


def generate_synthetic_history(spark, price_factor_fn, rise_probability_fn):
    """Simulate 60 daily runs over four routes, scraping each journey every third day with random price rises."""
    rng = Random(7)
    journeys, offers = [], []
    for journey_id in range(720):
        route_id = journey_id % 4 + 1
        departure_day = 30 + journey_id // 12
        base_price = 20.0
        departure = FIRST_RUN + timedelta(days=departure_day, hours=6)
        journeys.append(
            (journey_id, route_id, departure, departure + timedelta(minutes=journey_id))
        )
        for day in range(journey_id // 4 % 3, min(60, departure_day), 3):
            base_price *= (
                1.15
                if rng.random() < rise_probability_fn(route_id, departure_day - day)
                else 1
            )
            scrape_ts = FIRST_RUN + timedelta(days=day)
            offers.append(
                (
                    len(offers),
                    journey_id,
                    route_id,
                    scrape_ts,
                    base_price * price_factor_fn(route_id, day),
                    "EUR",
                )
            )
    return make_df(spark, OFFERS, offers), make_df(spark, JOURNEYS, journeys)


def steep_at_the_end(_route_id, days_to_departure):
    return 0.6 if days_to_departure < 7 else 0.1


def test_detects_dates_of_injected_campaigns_and_tariff_changes(spark):
    def get_price_factor(route_id, day):
        first_campaign = 0.8 if 10 <= day < 17 else 1
        second_campaign = 0.8 if 24 <= day < 30 else 1
        return (
            first_campaign
            * second_campaign
            * (1.05 if day >= 50 else 1)
            * (0.7 if route_id == 2 and day >= 40 else 1)
        )

    changes_df = tariffs.detect_tariff_changes(
        *generate_synthetic_history(spark, get_price_factor, steep_at_the_end)
    )
    assert tuples(
        changes_df, "began_on", "ended_on", "route_id", "kind", "price_factor"
    ) == [
        (
            date(2026, 5, 11),
            date(2026, 5, 17),
            None,
            "campaign",
            pytest.approx(0.8, abs=0.02),
        ),
        (
            date(2026, 5, 25),
            date(2026, 5, 30),
            None,
            "campaign",
            pytest.approx(0.8, abs=0.02),
        ),
        (date(2026, 6, 10), None, 2, "tariff_change", pytest.approx(0.7, abs=0.02)),
        (date(2026, 6, 20), None, None, "tariff_change", pytest.approx(1.05, abs=0.02)),
    ]


def test_campaign_price_factor_is_accurate_with_few_travel_dates(spark):
    offers_df, journeys_df = generate_synthetic_history(
        spark, lambda _, day: 0.8 if 10 <= day < 31 else 1, lambda *_: 0.03
    )
    departure_day = F.expr("30 + journey_id DIV 12")
    changes_df = tariffs.detect_tariff_changes(
        offers_df, journeys_df.where(departure_day.between(60, 67))
    )
    assert tuples(changes_df, "began_on", "ended_on", "kind", "price_factor") == [
        (date(2026, 5, 11), date(2026, 5, 31), "campaign", pytest.approx(0.8, abs=0.02))
    ]


def test_normal_price_rises_are_not_flagged_as_tariff_changes(spark):
    assert tariffs.detect_tariff_changes(
        *generate_synthetic_history(spark, lambda *_: 1, steep_at_the_end)
    ).isEmpty()


def test_estimated_change_rates_predict_held_out_changes(spark, sample_folder):
    offers_df, journeys_df, routes_df = read_tables(
        spark, sample_folder, OFFERS, JOURNEYS, ROUTES
    )
    cutoff = utc("2026-07-10")
    rates_df = search_rates.estimate_change_rates(
        offers_df.where(F.col("scrape_ts") < cutoff), journeys_df, routes_df
    )
    held_out_df = offers_df.where(
        F.col("scrape_ts").between(cutoff, cutoff + timedelta(days=10))
    )
    observed_df = (
        search_rates.count_price_changes(held_out_df, journeys_df)
        .groupBy(*search_rates.SEARCH_TARGET_KEY)
        .sum("changes")
    )
    change_counts = [
        count
        for _, count in tuples(
            rates_df.join(observed_df, search_rates.SEARCH_TARGET_KEY),
            "changes_per_day",
            "sum(changes)",
        )
    ]
    assert len(change_counts) > 50
    assert sum(change_counts[len(change_counts) // 2 :]) >= 2 / 3 * sum(change_counts)


def test_volatile_routes_get_more_searches_within_rate_limit(spark):
    history_dfs = generate_synthetic_history(
        spark, lambda *_: 1, lambda route_id, _: {1: 0.8, 2: 0.2}.get(route_id, 0.01)
    )
    routes_df = make_df(
        spark, ROUTES, [(route_id, "1", str(route_id)) for route_id in range(1, 6)]
    )
    budget = search_rates.RequestBudget(requests_per_second=0.02)
    frequencies_df = search_rates.allocate_search_frequencies(
        search_rates.estimate_change_rates(*history_dfs, routes_df), budget
    )
    searches_by_route = dict(
        tuples(frequencies_df.groupBy("route_id").sum("searches_per_day"))
    )
    assert (
        searches_by_route[1] > searches_by_route[2] > searches_by_route[3] > 0
        and searches_by_route[5] > 0
    )
    assert frequencies_df.count() == 5 * 70

    schedule_pdf = pd.DataFrame(
        records(search_rates.build_search_schedule(frequencies_df, budget))
    ).sort_values("search_no")
    min_interval = timedelta(seconds=budget.requests_per_search / 0.02)
    assert schedule_pdf.search_at.diff().min() >= min_interval
    assert set(schedule_pdf.search_at.dt.date) == {date(2026, 6, 30)}
    assert len(schedule_pdf) * min_interval >= timedelta(hours=21)
    counts_pdf = schedule_pdf.groupby(["route_id", "travel_date"]).searches_per_day.agg(
        ["size", "first"]
    )
    assert (abs(counts_pdf["size"] - counts_pdf["first"]) < 1).all()


def test_schedule_limits_routes_without_offers_to_exploration_share(
    spark, sample_folder
):
    schedule_pdf = pd.DataFrame(
        records(queries.adaptive_search_schedule(spark, sample_folder))
    )
    budget = search_rates.RequestBudget()
    assert len(schedule_pdf) == pytest.approx(budget.searches_per_day, rel=0.02)
    assert (~schedule_pdf.has_offers).mean() == pytest.approx(
        budget.exploration_share, abs=0.01
    )
    assert schedule_pdf.search_at.sort_values().diff().min() >= timedelta(
        seconds=budget.seconds_per_search
    )


def test_adaptive_schedule_detects_more_held_out_changes_than_fixed_grid_at_equal_cost(
    spark, sample_folder
):
    offers_df, journeys_df, routes_df = read_tables(
        spark, sample_folder, OFFERS, JOURNEYS, ROUTES
    )
    fixed_search_count = routes_df.count() * len(DEFAULT_RULES.offsets)
    budget = search_rates.RequestBudget(
        requests_per_second=fixed_search_count
        / search_rates.RequestBudget().searches_per_day
    )
    totals = pd.DataFrame(
        records(
            search_rates.backtest(
                offers_df, journeys_df, routes_df, queries.RISE_CUTOFF, budget
            )
        )
    ).sum()
    assert totals.changes >= totals.caught_by_adaptive > totals.caught_by_even > 100
    assert totals.days_late_adaptive < 0.7 * totals.days_late_even
