"""Test the backlog, inventory audit and replenishment on hand-computed cases, and the forecast on held-out weeks."""

from __future__ import annotations

import datetime as dt
import math
from itertools import groupby

import pytest

from quayside.models.demand import forecast_weekly_demand
from quayside.operators import audit, backlog, replenishment
from quayside.operators.cleaning import silver_orders, silver_production
from quayside.queries import planning
from quayside.queries.statements import statement
from quayside.schemas import INVENTORY, ORDERS, PRODUCTION
from quayside.sources.extract import read_extract
from tests.support import (
    assert_tables_equal,
    count,
    day,
    make_df,
    make_order,
    output,
    collect_sorted_rows,
    run_sql,
    sample_extract,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_extract, empty_extract):
    return {
        "sample": sample_extract("sf0.01"),
        "awkward": awkward_extract,
        "empty": empty_extract,
    }[request.param]


def make_silver_orders_df(spark, *rows):
    return silver_orders(make_df(spark, ORDERS, rows))


def test_open_order_ageing_uses_site_lead_times(spark):
    delivered = [
        make_order(1, 1, 3),
        make_order(2, 1, 5),
        make_order(3, 1, 11),
        make_order(4, 9, 2),
    ]
    undelivered = [
        make_order(1, 1, None),
        make_order(5, 10, None),
        make_order(6, 9, None),
        make_order(7, 25, None, product="B"),
    ]
    ageing = backlog.compute_order_ageing(
        make_silver_orders_df(spark, *delivered, *undelivered), day(20)
    )
    assert collect_sorted_rows(
        ageing.select("order_id", "age_days", "usual_lead_days", "limit_days", "status")
    ) == [
        (1, 19, 4, 10, "delivered"),
        (5, 10, 4, 10, "in_transit"),
        (6, 11, 4, 10, "probably_lost"),
        (7, -5, None, None, "unknown"),
    ]


def test_daily_backlog_tracks_orders_and_deliveries(spark):
    orders = make_silver_orders_df(
        spark,
        make_order(1, 1, 8),
        make_order(2, 2, 4, quantity=5),
        make_order(3, 3, None),
        make_order(4, 3, 3),
    )
    daily_backlog = backlog.compute_daily_backlog(
        orders,
        make_df(spark, INVENTORY, [count(day_num, 9) for day_num in (0, 3, 6, 8)]),
    )
    expected = [
        (0, 0, 0, 0, None),
        (3, 25, 0, 1, 2),
        (2, 20, 1, 1, 5),
        (1, 10, 1, 1, 5),
    ]
    assert [row[4:] for row in collect_sorted_rows(daily_backlog)] == expected


def test_audit_spans_missing_stock_counts_and_skips_missing_production(spark):
    counts = [
        count(1, 50),
        count(2, 60),
        count(3, None),
        count(4, 85),
        count(6, 0),
        count(7, 90),
    ]
    production = silver_production(
        make_df(
            spark, PRODUCTION, [output(day_num, 20) for day_num in (1, 2, 3, 4, 6, 7)]
        )
    )
    orders = make_silver_orders_df(spark, make_order(1, 2, 5), make_order(2, 3, None))
    assert collect_sorted_rows(
        audit.find_inventory_discrepancies(
            orders, production, make_df(spark, INVENTORY, counts)
        )
    ) == [
        (day(4), "EU", "A", day(2), 60, 40, 10, 90, 85, -5, 2),
        (day(7), "EU", "A", day(6), 0, 20, 0, 20, 90, 70, 1),
    ]


def test_quarter_without_deliveries_falls_back_to_site_lead_times(spark):
    orders = make_silver_orders_df(
        spark,
        make_order(1, 1, 3),
        make_order(2, 1, 7),
        make_order(3, 100, None, quantity=3),
    )
    reorder_points = replenishment.reorder_points(
        orders,
        make_df(spark, INVENTORY, [count(day_num, 9) for day_num in (1, 2, 100)]),
        2,
    )
    q3, q4 = (row[2:] for row in collect_sorted_rows(reorder_points))
    assert q3 == pytest.approx(
        ("Q3", 2, 10, 10, 4, 2, 2 * math.sqrt(800), 40 + 2 * math.sqrt(800))
    )
    assert q4 == ("Q4", 1, 3, 0, 4, 2, 12, 24)


def reference_replay(daily_rows: list[dict]) -> tuple:
    stock, outstanding, order_quantities, simulated_levels = None, [], [], []
    for row in daily_rows:
        received = sum(
            units for due, units in outstanding if due <= row["date"].toordinal()
        )
        outstanding = [
            (due, units) for due, units in outstanding if due > row["date"].toordinal()
        ]
        stock = (
            (row["stock_level"] or 0)
            if stock is None
            else stock + received - row["demand"]
        )
        position = stock + sum(units for _, units in outstanding)
        if row["reorder_point"] is not None and position < round(
            row["reorder_point"], 6
        ):
            if (
                units := math.ceil(
                    round(row["reorder_point"] + 7 * row["mean_demand"], 6)
                )
                - position
            ) > 0:
                outstanding.append(
                    (
                        row["date"].toordinal()
                        + max(1, math.ceil(row["mean_lead_days"])),
                        units,
                    )
                )
                order_quantities.append(units)
        simulated_levels.append((stock, row["warehouse_capacity"]))
    observed_levels = [
        (row["stock_level"], row["warehouse_capacity"])
        for row in daily_rows
        if row["stock_level"] is not None
    ]

    def count_incidents(series: list[tuple]) -> tuple[int, int]:
        return sum(level <= 0 for level, _ in series), sum(
            capacity is not None and level > capacity for level, capacity in series
        )

    return (
        len(daily_rows),
        len(order_quantities),
        sum(order_quantities),
        *count_incidents(simulated_levels),
        *count_incidents(observed_levels),
    )


def test_replenishment_replay_matches_reference_simulation(spark, folder):
    daily_sql = f"""FROM ({statement("demand_cells")}) JOIN ({statement("reorder_points")}) USING (region, product, quarter)
        ORDER BY region, product, date"""
    rows_by_site = groupby(
        run_sql(folder, daily_sql).to_pylist(),
        lambda row: (row["region"], row["product"]),
    )
    expected = [(*site, *reference_replay(list(rows))) for site, rows in rows_by_site]
    assert collect_sorted_rows(planning.replenishment_replay(spark, folder)) == expected


def test_forecast_covers_every_week_and_beats_naive_baseline(spark, folder):
    weekly_sql = """SELECT region, product, week_start,
            ifnull(sum(quantity) FILTER (order_date - week_start BETWEEN 0 AND 6), 0)::BIGINT AS demand,
            ifnull(sum(quantity) FILTER (order_date - week_start BETWEEN -7 AND -1), 0)::BIGINT AS previous
        FROM customer_orders, (SELECT DATE '2024-07-01' + 7 * range::INT AS week_start FROM range(27))
        WHERE region IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2, 3 HAVING min(order_date) < week_start"""
    forecasts = planning.demand_forecast(spark, folder).toArrow()
    expected = run_sql(folder, weekly_sql)
    assert_tables_equal(
        forecasts.drop_columns("forecast"), expected.drop_columns("previous")
    )
    merged = forecasts.to_pandas().merge(expected.to_pandas())
    assert merged.forecast.between(0, 1e12).all()
    if folder == sample_extract("sf0.01"):
        merged = merged[
            (merged.week_start < dt.date(2024, 12, 30))
            & (merged.demand <= 1e9)
            & (merged.previous <= 1e9)
        ]
        assert (merged.forecast - merged.demand).abs().sum() <= 0.9 * (
            merged.previous - merged.demand
        ).abs().sum()


def test_forecast_does_not_leak_current_or_future_weeks(spark):
    orders, counts = (
        read_extract(spark, sample_extract("sf0.001"), table)
        for table in (ORDERS, INVENTORY)
    )
    history = orders.where(orders.order_date < day(8)), counts.where(
        counts.date < day(8)
    )
    with_future, without_future = (
        forecast_weekly_demand(*inputs, day(8), day(8))
        for inputs in ((orders, counts), history)
    )
    assert (
        collect_sorted_rows(with_future.drop("demand"))
        == collect_sorted_rows(without_future.drop("demand"))
        != []
    )
