"""Test the business rules with examples small enough to check by hand."""

from __future__ import annotations

import pytest

from quayside.operators import cleaning, duplicates, obt, otif, promises
from quayside.operators.slicing import Slice
from quayside.schemas import INVENTORY, ORDERS, PRODUCTION
from tests.support import count, day, make_df, make_order, output, collect_sorted_rows


@pytest.fixture
def orders(spark):
    return lambda *rows: cleaning.silver_orders(make_df(spark, ORDERS, rows))


@pytest.fixture
def cells(spark):
    return lambda *rows: cleaning.silver_inventory(make_df(spark, INVENTORY, rows))


def test_on_time_is_null_for_undelivered_orders(orders):
    silver = orders(
        make_order(1, 1, 5),
        make_order(2, 1, 6),
        make_order(3, 1, 7),
        make_order(4, 1, None),
        make_order(5, 1, 3, promise=None),
    )
    measures = [row[-3:] for row in collect_sorted_rows(silver)]
    assert measures == [
        (4, -1, True),
        (5, 0, True),
        (6, 1, False),
        (None, None, None),
        (2, None, None),
    ]


def test_inventory_deduplication_keeps_row_with_lowest_stock_level(cells):
    counts_by_day = {
        1: [(5, None), (6, 1)],
        2: [(None, 9), (None, 3), (None, None)],
        3: [(None, 1), (8, 7), (8, None), (8, -2)],
    }
    deduplicated = cells(
        *(
            count(day_num, *values)
            for day_num, rows in counts_by_day.items()
            for values in rows
        )
    )
    assert [row[3:5] for row in collect_sorted_rows(deduplicated)] == [
        (5, None),
        (None, 3),
        (8, -2),
    ]


def test_daily_gap_uses_previous_stock_count_regardless_of_age(spark, orders, cells):
    production = cleaning.silver_production(
        make_df(spark, PRODUCTION, [output(1, 30), output(9, 30)])
    )
    orders_df = orders(make_order(1, 9, 12, quantity=50), make_order(2, 5, 8))
    obt_df = obt.build_obt(
        orders_df, production, cells(count(1, 15), count(9, 0), count(10, 4))
    )
    balances = collect_sorted_rows(obt_df.select("date", "total_quantity", "daily_gap"))
    assert balances == [(day(1), 0, None), (day(9), 50, -5), (day(10), 0, None)]


def test_duplicates_differing_only_by_nulls_are_classified_as_identical(spark):
    rows = [
        make_order(1, 1, 6),
        make_order(1, 1, None),
        make_order(2, 1, 6),
        make_order(2, 1, 6, product="B"),
        make_order(3, 1, 6),
    ]
    kinds = duplicates.classify_duplicates(make_df(spark, ORDERS, rows)).select(
        "order_id", "kind"
    )
    assert collect_sorted_rows(kinds) == [(1, "identical"), (2, "divergent")]


def test_headline_kpis_use_first_product_on_tie_and_zero_for_missing_quarter(orders):
    daily = obt.aggregate_daily_orders(
        orders(
            *(
                make_order(1, 1, day_num, product=product)
                for product in "BA"
                for day_num in (6, 9, None)
            )
        )
    )
    assert collect_sorted_rows(otif.compute_headline_kpis(daily, quarter=1)) == [
        (33.3, 6.5, 0.0, -33.3, "A", 33.3)
    ]


def test_otif_estimated_from_daily_means_counts_late_order_as_on_time(orders):
    early_and_late = orders(make_order(1, 1, 4), make_order(2, 1, 8))
    assert collect_sorted_rows(
        promises.estimate_otif_by_sla(obt.aggregate_daily_orders(early_and_late), [5])
    ) == [(5, 1, 100.0)]
    assert collect_sorted_rows(
        promises.compute_exact_otif_by_sla(early_and_late, [5, 7])
    ) == [("EU", 5, 2, 1, 50.0), ("EU", 7, 2, 2, 100.0)]


@pytest.mark.parametrize(
    ("selection", "kept"),
    [
        (Slice(), 3),
        (Slice(regions=[]), 0),
        (Slice(regions={"NA"}), 1),
        (Slice(products=["A"], first_day=day(2), last_day=day(2)), 1),
    ],
)
def test_slice_filters_rows(spark, selection, kept):
    inventory = make_df(
        spark, INVENTORY, [count(1, 1), count(2, 1), count(3, 1, region="NA")]
    )
    assert selection.apply(inventory).count() == kept


def test_slice_rejects_string_instead_of_collection():
    with pytest.raises(TypeError):
        Slice(regions="EU")
