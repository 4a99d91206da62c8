"""Test the models against brute-force reference implementations and check their accuracy on held-out days."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from quayside.models import (
    backfitting,
    late_delivery,
    regimes,
    regression,
    stock_profiles,
    stockout_effect,
    stockout_risk,
)
from quayside.operators.cleaning import (
    silver_inventory,
    silver_orders,
    silver_production,
)
from quayside.queries import inputs, models
from quayside.queries.defaults import MODEL_CUTOFF
from quayside.queries.statements import statement
from quayside.schemas import INVENTORY, ORDERS, PRODUCTION
from quayside.sources.extract import read_extract
from tests.support import (
    assert_tables_equal,
    count,
    make_df,
    make_order,
    output,
    collect_sorted_rows,
    run_sql,
    sample_extract,
)

SITE_KEY = ["region", "product"]


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_extract):
    return sample_extract("sf0.01") if request.param == "sample" else awkward_extract


def table(
    folder: str, name: str, columns: str = "*", clauses: str = ""
) -> pd.DataFrame:
    return run_sql(
        folder, f"SELECT {columns} FROM ({statement(name)}) {clauses}"
    ).to_pandas()


def reference_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positive = labels.astype(bool)
    n_pos, n_neg = positive.sum(), (~positive).sum()
    return (scores.rank()[positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def reference_two_means(days: np.ndarray) -> tuple:
    fast, slow, is_fast = 5.0, 10.0, None
    while (
        is_fast is None
        or (is_fast != (abs(days - fast) - abs(days - slow) < 1e-9)).any()
    ):
        is_fast = abs(days - fast) - abs(days - slow) < 1e-9
        fast = days[is_fast].mean() if is_fast.any() else fast
        slow = slow if is_fast.all() else days[~is_fast].mean()
    return (
        is_fast.sum(),
        (~is_fast).sum(),
        fast if is_fast.any() else None,
        None if is_fast.all() else slow,
    )


def test_regimes_match_reference_two_means(spark, folder):
    orders = table(
        folder,
        "silver_orders",
        "region, product, lead_time_days",
        "WHERE lead_time_days >= 0",
    )
    expected = {
        site: reference_two_means(rows.lead_time_days.to_numpy())
        for site, rows in orders.groupby(SITE_KEY)
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(models.lead_time_regimes(spark, folder))
    }
    assert actual == {site: pytest.approx(fit) for site, fit in expected.items()}


def test_regimes_repopulate_empty_cluster_and_assign_ties_to_fast_cluster(spark):
    lead_times = {
        "refilled": [8, 40, 60],
        "all fast": [3, 3],
        "tie": [1, 1, 7, 11],
        "creeping": list(range(0, 300, 3)),
    }
    orders = [
        make_order(1, 1, 1 + days, product=name)
        for name, values in lead_times.items()
        for days in values
    ]
    fits = regimes.fit_lead_time_regimes(silver_orders(make_df(spark, ORDERS, orders)))
    expected = {
        name: reference_two_means(np.array(values))
        for name, values in lead_times.items()
    }
    assert {row[1]: row[2:] for row in collect_sorted_rows(fits)} == expected


def reference_backfit(folder: str, sweeps: int) -> dict[tuple, tuple]:
    columns = "region, product, strftime(order_date, '%Y-%m') AS month, delay_days"
    orders = table(folder, "silver_orders", columns).dropna()
    effects = pd.DataFrame(
        0.0, index=orders.index, columns=["region", "product", "month"]
    )
    for _ in range(sweeps):
        for factor in effects:
            residual = (
                orders.delay_days
                - orders.delay_days.mean()
                - effects.drop(columns=factor).sum(axis=1)
            )
            effects[factor] = residual.groupby(orders[factor]).transform("mean")
    levels = {
        (factor, level): (len(rows), rows.iloc[0])
        for factor in effects
        for level, rows in effects[factor].groupby(orders[factor])
    }
    levels["overall", "all"] = len(orders), orders.delay_days.mean()
    return {
        level: pytest.approx(fit, rel=1e-9, abs=1e-9) for level, fit in levels.items()
    }


def test_delay_effects_match_reference_backfitting(spark, folder):
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(models.delay_effects(spark, folder))
    } == reference_backfit(folder, 10)


def test_delay_effects_match_reference_above_broadcast_limit(
    spark, awkward_extract, monkeypatch
):
    monkeypatch.setattr(backfitting, "MAX_BROADCAST_PAIRS", 0)
    effects = backfitting.fit_delay_effects(
        inputs.orders(spark, awkward_extract), sweeps=2
    )
    assert {
        row[:2]: row[2:] for row in collect_sorted_rows(effects)
    } == reference_backfit(awkward_extract, 2)


def test_regression_matches_numpy_least_squares(spark, folder):
    rows = table(
        folder,
        "silver_orders",
        "1, stockout_flag, quarter(date) = 3, ln(quantity), delay_days",
        f"""JOIN ({statement("silver_inventory")}) USING (region, product)
        WHERE date = order_date AND quantity > 0 AND delay_days IS NOT NULL AND stock_level IS NOT NULL""",
    ).to_numpy(float)
    coefficients, [residual_ss], *_ = np.linalg.lstsq(rows[:, :4], rows[:, 4])
    expected = (
        len(rows),
        *coefficients,
        1 - residual_ss / (len(rows) * rows[:, 4].var()),
    )
    assert collect_sorted_rows(models.delay_driver_regression(spark, folder)) == [
        pytest.approx(expected, rel=1e-8)
    ]


@pytest.mark.parametrize(
    "days_and_sizes",
    [
        [(-5, 7), (-4, 7), (1, 7), (2, 7), (2, 7)],
        [(-5, 3), (-5, 9), (1, 4), (1, 20)],
        [(-5, 3), (-5, 9), (2, 4), (2, 20)],
        [(-5, 3), (-4, 6), (1, 15), (2, 30)],
    ],
    ids=[
        "one size",
        "no stockout",
        "stockout is the quarter",
        "size follows both flags",
    ],
)
def test_rank_deficient_regression_returns_nulls(spark, days_and_sizes):
    inventory = silver_inventory(
        make_df(
            spark, INVENTORY, [count(-5, 9), count(-4, 0), count(1, 9), count(2, 0)]
        )
    )
    orders = [
        make_order(i, day_num, day_num + i, quantity=size)
        for i, (day_num, size) in enumerate(days_and_sizes)
    ]
    fit = regression.fit_delay_regression(
        silver_orders(make_df(spark, ORDERS, orders)), inventory
    )
    assert collect_sorted_rows(fit) == [(len(orders), None, None, None, None, None)]


def test_regression_r2_is_null_for_constant_delay(spark):
    inventory = silver_inventory(
        make_df(spark, INVENTORY, [count(-5, 9), count(-4, 0), count(1, 9)])
    )
    orders = [
        make_order(1, day_num, day_num + 12, quantity=size)
        for day_num, size in [(-5, 3), (-5, 5), (-4, 6), (1, 15), (1, 2)]
    ]
    [fit] = collect_sorted_rows(
        regression.fit_delay_regression(
            silver_orders(make_df(spark, ORDERS, orders)), inventory
        )
    )
    assert fit == pytest.approx((5, 7, 0, 0, 0, None), abs=1e-9)


def test_clusters_converge_and_explain_profile_variance(spark, folder):
    flags = ["stockout", "overflow"]
    columns = "*, quarter(date) AS q, stockout_flag IS TRUE AS stockout, overflow_flag IS TRUE AS overflow"
    inventory = table(folder, "silver_inventory", columns)
    seasonal = inventory.groupby([*SITE_KEY, "q"])[flags].mean().unstack()
    overall = inventory.groupby(SITE_KEY)[flags].mean()
    profiles = seasonal.apply(lambda rates: rates.fillna(overall[rates.name[0]]))
    result = (
        models.stock_profile_clusters(spark, folder)
        .toPandas()
        .set_index(SITE_KEY)
        .sort_index()
    )

    assert result.cells.equals(inventory.groupby(SITE_KEY).size().rename("cells"))
    assert set(result.cluster) == {0, 1, 2, 3}
    points = profiles.to_numpy()
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), result.cluster]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        result.cluster.groupby([profile.tobytes() for profile in points]).nunique() == 1
    ).all()
    if folder == sample_extract("sf0.01"):
        assert (
            assigned_sq_distances.sum()
            <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def test_clusters_do_not_depend_on_input_partitioning(spark):
    inventory = inputs.load_daily_stock(spark, sample_extract("sf0.01"))
    assert_tables_equal(
        stock_profiles.cluster_stock_profiles(inventory.repartition(13)),
        stock_profiles.cluster_stock_profiles(inventory),
    )


@pytest.mark.parametrize(
    ("levels", "expected"), [([5, 5], [0, 0]), ([0, 5, 500, 5], [2, 1, 0, 1])]
)
def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark, levels, expected):
    counts = [count(1, level, product=str(site)) for site, level in enumerate(levels)]
    clusters = stock_profiles.cluster_stock_profiles(
        silver_inventory(make_df(spark, INVENTORY, counts))
    )
    assert [row[-1] for row in collect_sorted_rows(clusters)] == expected


def test_late_delivery_model_scores_all_holdout_orders_and_meets_min_auc(spark, folder):
    scores = models.late_delivery_model(spark, folder).toArrow()
    holdout_sql = f"""SELECT order_id, region, product, order_date, actual_delivery_date > requested_delivery_date AS late
        FROM customer_orders WHERE order_date >= '{MODEL_CUTOFF}'"""
    assert_tables_equal(
        scores.drop_columns("late_probability"), run_sql(folder, holdout_sql)
    )
    scores = scores.to_pandas()
    assert scores.late_probability.between(0, 1).all()
    if folder == sample_extract("sf0.01"):
        labelled = scores.dropna(subset="late")
        assert reference_roc_auc(labelled.late, labelled.late_probability) >= 0.70


def test_stockout_risk_model_scores_all_in_stock_holdout_rows_and_meets_min_auc(
    spark, folder
):
    scores = models.stockout_risk_model(spark, folder).toArrow()
    holdout_sql = f"""SELECT date, region, product, EXISTS (
            FROM inventory i WHERE (i.region, i.product) = (c.region, c.product)
            AND i.stock_level <= 0 AND i.date BETWEEN c.date + 1 AND c.date + 7) AS runs_out
        FROM ({statement("silver_inventory")}) c WHERE stock_level > 0 AND date >= '{MODEL_CUTOFF}'"""
    assert_tables_equal(scores.drop_columns("risk"), run_sql(folder, holdout_sql))
    scores = scores.to_pandas()
    assert scores.risk.between(0, 1).all()
    if folder == sample_extract("sf0.01"):
        assert reference_roc_auc(scores.runs_out, scores.risk) >= 0.80


def test_scores_do_not_leak_future_data(spark):
    folder = sample_extract("sf0.001")
    as_of = f"DATE '{MODEL_CUTOFF + dt.timedelta(days=2)}'"
    orders = read_extract(spark, folder, ORDERS)
    counts = read_extract(spark, folder, INVENTORY)
    perturbed_orders = orders.selectExpr(
        "* EXCEPT (actual_delivery_date)",
        f"IF(order_date < DATE '{MODEL_CUTOFF}', actual_delivery_date, order_date) AS actual_delivery_date",
    )
    perturbed_counts = counts.selectExpr(
        "* EXCEPT (stock_level)", f"IF(date <= {as_of}, stock_level, 0) AS stock_level"
    )

    def collect_scores(orders, counts):
        inventory = silver_inventory(counts)
        late = late_delivery.score_late_deliveries(
            silver_orders(orders), inventory, MODEL_CUTOFF
        )
        risk = stockout_risk.score_stockout_risk(inventory, MODEL_CUTOFF)
        scores_to_date = late.where(f"order_date <= {as_of}"), risk.where(
            f"date <= {as_of}"
        )
        return [
            collect_sorted_rows(df.drop("late", "runs_out")) for df in scores_to_date
        ]

    baseline = collect_scores(orders, counts)
    assert all(baseline) and baseline == collect_scores(
        perturbed_orders, perturbed_counts
    )


def test_late_delivery_model_uses_site_history_when_stock_count_is_missing(spark):
    lead_times = {"always late": 9, "never late": 2}
    orders = [
        make_order(1, day_num, day_num + days, product=site)
        for site, days in lead_times.items()
        for day_num in range(-90, 3)
    ]
    counts = [
        count(day_num, 50, product=site)
        for site in lead_times
        for day_num in range(-90, 2)
    ]
    scores = late_delivery.score_late_deliveries(
        silver_orders(make_df(spark, ORDERS, orders)),
        silver_inventory(make_df(spark, INVENTORY, counts)),
        MODEL_CUTOFF,
    )
    assert [round(row[-1], 1) for row in collect_sorted_rows(scores)] == [1, 1, 0, 0]


def collect_effects(spark, orders, production, counts):
    effects = stockout_effect.estimate_stockout_effect(
        silver_orders(make_df(spark, ORDERS, orders)),
        silver_production(make_df(spark, PRODUCTION, production)),
        silver_inventory(make_df(spark, INVENTORY, counts)),
    )
    return sorted(effects.collect())


def test_stockout_effect_controls_for_idle_production(spark):
    rng, orders, production, counts = random.Random(3), [], [], []
    for site in map(str, range(40)):
        for day_num in range(2, 90, 7):
            is_idle = rng.random() < 0.5
            production.append(output(day_num - 1, 0 if is_idle else 30, product=site))
            counts.append(
                count(
                    day_num + 3,
                    0 if rng.random() < (0.75 if is_idle else 0.25) else 50,
                    product=site,
                )
            )
            lead_times = (
                5 if rng.random() < (0.3 if is_idle else 0.9) else 9 for _ in range(20)
            )
            orders += [
                make_order(1, day_num, day_num + days, product=site)
                for days in lead_times
            ]
    excluded_orders = [
        make_order(2, 2, 4, promise=None, product="0"),
        make_order(3, 2, 4, product="never counted"),
    ]
    adjusted, confounded = (
        collect_effects(spark, orders + excluded_orders, rows, counts)[0]
        for rows in (production, [])
    )
    assert (
        adjusted.effect_points_low < 0 < adjusted.effect_points_high < 5
        and confounded.effect_points_low > 20
    )
    assert (adjusted.orders, adjusted.left_out_orders) == (len(orders) + 2, 2)


def test_stockout_effect_recovers_simulated_effect_despite_confounding(spark):
    rng, orders, counts = random.Random(7), [], []
    for site in range(40):
        is_slow = site % 2 == 1
        for day_num in range(1, 90, 7):
            is_stockout = rng.random() < (0.6 if is_slow else 0.2)
            counts += [
                count(day_num, 50, product=str(site)),
                count(day_num + 3, 0 if is_stockout else 50, product=str(site)),
            ]
            on_time_probability = (0.45 if is_slow else 0.85) - 0.2 * is_stockout
            for _ in range(20):
                lead_time = 5 if rng.random() < on_time_probability else 9
                orders.append(
                    make_order(
                        len(orders), day_num, day_num + lead_time, product=str(site)
                    )
                )
    overall, europe = collect_effects(spark, orders, [], counts)
    assert (overall.scope, europe.region, overall[2:]) == ("overall", "EU", europe[2:])
    assert (
        15
        < overall.effect_points_low
        < 20
        < overall.effect_points_high
        < 25
        < overall.naive_points
    )
    assert overall.lost_orders == pytest.approx(
        overall.compared_orders * overall.effect_points / 100, abs=1
    )


def test_stockout_effect_matches_reference_sql(spark, folder):
    reference_sql = f"""WITH made AS ({statement("silver_production")}), marked AS (
            SELECT *, EXISTS (FROM inventory i WHERE (i.region, i.product) = (o.region, o.product) AND stock_level <= 0
                              AND i.date BETWEEN o.order_date AND o.requested_delivery_date) AS hit,
                   (SELECT IF(produced_quantity <= 0, 'idle', over_capacity::TEXT) FROM made p
                    WHERE p.region = o.region AND p.product = o.product AND p.date = o.order_date - 1) AS state
            FROM ({statement("silver_orders")}) o
            WHERE requested_delivery_date IS NOT NULL
              AND EXISTS (FROM inventory i WHERE i.region = o.region AND i.product = o.product AND stock_level NOTNULL)
        ), strata AS (
            SELECT count(*) FILTER (hit) AS n,
                   avg((on_time IS TRUE)::INT) FILTER (NOT hit) - avg((on_time IS TRUE)::INT) FILTER (hit) AS gap
            FROM marked
            GROUP BY region, product, state, quarter(order_date), IF(quantity > 0, length(bin(quantity)), NULL)
        ) SELECT sum(n)::BIGINT AS a, sum(n) FILTER (gap IS NOT NULL)::BIGINT AS b, sum(n * gap) AS c FROM strata"""
    overall = models.stockout_causal_effect(spark, folder).where("scope = 'overall'")
    [expected] = collect_sorted_rows(run_sql(folder, reference_sql))
    [actual] = collect_sorted_rows(
        overall.select("affected_orders", "compared_orders", "lost_orders")
    )
    assert actual == pytest.approx(expected, abs=0.051)


@pytest.mark.parametrize(
    "query",
    [
        models.lead_time_regimes,
        models.delay_effects,
        models.stock_profile_clusters,
        models.late_delivery_model,
        models.stockout_risk_model,
        models.stockout_causal_effect,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_extract, query):
    assert query(spark, empty_extract).collect() == []
