"""Test shared functions against exact arithmetic and Spark's built-in operators."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from quayside.functions import daysets, joins, rounding
from quayside.functions.frames import sql_string_literal
from quayside.functions.histogram import compute_histogram
from quayside.functions.matrix import pivot_with_other
from quayside.functions.ordering import KeyRanges, with_global_row_number
from quayside.functions.periods import build_month_filter, month_number
from quayside.session import session_settings
from tests.support import assert_tables_equal, collect_sorted_rows

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    scaled_magnitude = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return (scaled_magnitude if value > 0 else -scaled_magnitude) / 10**digits


def test_ratios_round_like_exact_fractions(spark):
    operands_df = spark.range(-420, 420).selectExpr(
        "id AS a", "explode(array(3, 8, 40, 200, 2000, 99999)) AS b"
    )
    rounded_df = operands_df.selectExpr(
        "a", "b", rounding.ratio("a", "b", 2), rounding.rounded("a / b", 2)
    )
    for a, b, from_integers, from_double in rounded_df.collect():
        assert (
            repr(from_integers)
            == repr(from_double)
            == repr(round_half_away_from_zero(Fraction(a, b), 2))
        )


def test_zero_denominator_returns_null(spark):
    result_df = spark.range(1).selectExpr(
        rounding.percent("1", "0", 1), rounding.mean_ratio("1", "0", 3)
    )
    assert tuple(result_df.first()) == (None, None)


def test_mean_ratio_preserves_precision_with_outlier(spark):
    pairs = [(2**31 - 1, 16_000), (41, 16_000)]
    input_df = spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, pairs))} AS given(a, b)"
    )
    [mean] = input_df.selectExpr(rounding.mean_ratio("a", "b", 4)).first()
    assert (
        mean
        == round_half_away_from_zero(sum(Fraction(*pair) for pair in pairs) / 2, 4)
        == 67108.8653
    )


def test_string_literals_round_trip_through_sql_parser(spark):
    text = 'it\'s \\n a "can" \\ of ${spark.app.name}'
    assert spark.range(1).selectExpr(sql_string_literal(text)).first()[0] == text


def test_date_range_mask_sets_exactly_the_days_in_range(spark):
    starts_df = spark.range(-70, 70).selectExpr("INT(id) AS a")
    ranges_df = starts_df.selectExpr(
        "a", "explode(array(a, a + 1, a + 63, a + 130)) AS b"
    )
    start_date = "date_from_unix_date(a)"
    end_date = "date_from_unix_date(b)"
    blocks_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence({daysets.date_to_block(start_date)}, {daysets.date_to_block(end_date)})) AS block",
    )
    for a, b, block, mask in collect_sorted_rows(
        blocks_df.selectExpr(
            "*", f"{daysets.date_range_mask('block', start_date, end_date)} AS mask"
        )
    ):
        assert mask % 2**64 == sum(
            1 << bit for bit in range(64) if a <= 64 * block + bit <= b
        )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ("0, 1, 2, 2, 4, NULL", [(0, 0.0, 2.0, 2), (1, 2.0, 4.0, 3)]),
        ("7, 7", [(0, 6.5, 7.0, 0), (1, 7.0, 7.5, 2)]),
        (
            "0.1D, 0.3D, 0.5D",
            [(0, 0.1, pytest.approx(0.3), 1), (1, pytest.approx(0.3), 0.5, 2)],
        ),
        ("INT(NULL)", []),
    ],
    ids=["edges", "one value", "edge lost in binary", "no values"],
)
def test_histogram(spark, values, expected):
    assert (
        collect_sorted_rows(
            compute_histogram(
                spark.sql(f"SELECT explode(array({values})) AS x"), "x", 2
            )
        )
        == expected
    )


@pytest.mark.parametrize("months", [0, 3, 2500])
def test_month_filter_matches_only_months_in_input(spark, months):
    dates_df = spark.range(3000).selectExpr(
        "id", "IF(id = 1, NULL, add_months(DATE '1969-11-30', INT(id))) AS date"
    )
    calendar_df = dates_df.selectExpr("*", f"{month_number()} AS month")
    assert (
        calendar_df.filter(
            build_month_filter(dates_df.filter(f"id < {months}"), "date")
        ).count()
        == months
    )


@pytest.mark.parametrize("count", [1, 2, 7])
def test_key_range_partitions_are_balanced_and_ordered(spark, count):
    input_df = spark.range(7000).selectExpr(
        "IF(id % 9 = 0, NULL, STRING(id % 3)) AS a", "concat('é\"', id) AS b"
    )
    partitioned_df = (
        KeyRanges.dividing(input_df, ["a", "b"], count)
        .place(input_df)
        .selectExpr("*", "spark_partition_id() AS task")
    )
    partition_ids = [row.task for row in partitioned_df.orderBy("a", "b").collect()]
    assert partition_ids == sorted(partition_ids) and all(
        0.6 < partition_ids.count(i) * count / 7000 < 1.4 for i in range(count)
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    with session_settings(spark, NO_BROADCAST):
        result_df = with_global_row_number(
            spark.range(500).selectExpr("(id * 7919) % 500 AS x"), ["x"], "place"
        )
    assert collect_sorted_rows(result_df) == [(x, x + 1) for x in range(500)]


def test_pivot_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="clashing"):
        pivot_with_other(
            spark.range(1),
            down="id",
            across="id",
            shown=["NA", "na"],
            rest="other",
            measure="count(*)",
        )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (one third hot key, one sixth null keys) and a lookup table of the even keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id END AS key"
    skewed_df = spark.range(6000, numPartitions=8).selectExpr(key_expr)
    return skewed_df, spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join_without_partition_skew(spark, skewed, how):
    skewed_df, lookup_df = skewed
    with session_settings(spark, {**NO_BROADCAST, joins.HOT_KEY_ROWS_SETTING: "500"}):
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
        assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_sizes = collect_sorted_rows(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    assert max(size for _, size in partition_sizes) < 500


def test_hot_keys_over_limit_fall_back_to_regular_join(spark, skewed, monkeypatch):
    skewed_df, lookup_df = skewed
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    with session_settings(spark, {joins.HOT_KEY_ROWS_SETTING: "1"}):
        assert collect_sorted_rows(joins.find_hot_keys(skewed_df, ["key"])) == [(0,)]
        assert_tables_equal(
            joins.skew_join(skewed_df, lookup_df, ["key"]),
            skewed_df.join(lookup_df, "key", "left"),
        )


@pytest.mark.parametrize(
    ("limit", "fits"),
    [("10MB", True), ("25200", True), ("25199", False), ("24k", False), ("-1", False)],
)
def test_broadcast_depends_on_measured_size(spark, limit, fits):
    """The table holds 100,800 bytes, and its uncompressed size may be up to four times the broadcast threshold."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            joins.fits_broadcast(
                spark.range(100).selectExpr("repeat('é', 500) AS text")
            )
            == fits
        )
