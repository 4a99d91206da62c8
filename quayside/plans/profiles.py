"""Data profiling reports for analysts to review after a load, one per stored layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.functions.ordering import preview
from quayside.operators import duplicates, obt, otif, plants, promises, quality, stock
from quayside.plans import bronze, layout, silver
from quayside.plans.reporting import Figure, merged_gold, publish, published_values
from quayside.schemas import SITE_KEY
from quayside.sources.lake import Lake, Snapshot


def _build_bronze_figures(lake: Lake) -> list[Figure]:
    bronze_tables = layout.read_layer(lake.snapshot(), "bronze")
    orders = bronze_tables["orders"]
    production = bronze_tables["production"]
    inventory = bronze_tables["inventory"]
    return [
        Figure("orders/duplicates", lambda: duplicates.summary(orders)),
        Figure(
            "orders/duplicate_sample",
            lambda: preview(duplicates.find_duplicate_rows(orders)),
            ("order_id",),
        ),
        Figure(
            "orders/divergent_rows",
            lambda: duplicates.find_conflicting_rows(orders),
            ("order_id",),
        ),
        Figure(
            "tables/quality",
            lambda: bronze.quality_metrics(lake),
            ("table_name", "metric"),
        ),
        Figure(
            "orders/duplicate_impact",
            lambda: duplicates.measure_dedup_impact(orders),
            ("region",),
        ),
        Figure(
            "codes/frequencies",
            lambda: quality.code_frequencies(bronze_tables),
            ("table_name", "column_name", "value"),
        ),
        Figure("inventory/calendar", lambda: quality.calendar_completeness(inventory)),
        Figure(
            "inventory/nonpositive_stock",
            lambda: quality.nonpositive_stock(inventory),
            SITE_KEY,
            ranked_by="-days",
        ),
        Figure(
            "inventory/overflow_excess",
            lambda: quality.overflow_excess(inventory),
            SITE_KEY,
            ranked_by="-days",
        ),
        Figure(
            "production/excess",
            lambda: quality.excess_output(production),
            ("plant", "product"),
            ranked_by="-days",
        ),
        Figure(
            "production/excess_histogram",
            lambda: quality.excess_output_histogram(production),
            ("bin",),
        ),
    ]


def _build_silver_figures(
    snapshot: Snapshot, pivot_plants: Sequence[str]
) -> list[Figure]:
    silver_tables = layout.read_layer(snapshot, "silver")
    orders = silver_tables["orders"]
    production = silver_tables["production"]
    inventory = silver_tables["inventory"]
    return [
        Figure(
            "orders/reconciliation",
            lambda: obt.reconcile_orders(orders, inventory),
            ("outcome",),
        ),
        Figure("orders/delivered", lambda: promises.summarize_delivered_orders(orders)),
        Figure(
            "orders/lead_time_histogram",
            lambda: promises.compute_lead_time_histogram(orders),
            ("bin",),
        ),
        Figure(
            "orders/delay_histogram",
            lambda: promises.compute_delay_histogram(orders),
            ("bin",),
        ),
        Figure(
            "production/utilization",
            lambda: plants.by_product(production),
            ("plant", "product"),
        ),
        Figure(
            "production/matrix",
            lambda: plants.build_product_plant_matrix(production, pivot_plants),
            ("product",),
        ),
        Figure(
            "tables/removed_rows",
            lambda: silver.build_dedup_report(snapshot),
            ("table_name",),
        ),
        Figure("inventory/summary", lambda: stock.summary(inventory)),
        Figure(
            "inventory/utilization_histogram",
            lambda: stock.utilization_histogram(inventory),
            ("bin",),
        ),
    ]


def _build_gold_figures(
    gold_df: DataFrame, pivot_plants: Sequence[str]
) -> list[Figure]:
    rows_with_plant = gold_df.filter("plant IS NOT NULL")
    return [
        Figure(
            "delivery/regions",
            lambda: otif.summarize_by_region(gold_df),
            ("region",),
            ranked_by="otif_pct",
        ),
        Figure("delivery/overall", lambda: otif.summarize_overall(gold_df)),
        Figure(
            "delivery/products",
            lambda: otif.summarize_by_product(gold_df),
            ("product",),
            ranked_by="otif_pct",
        ),
        Figure("delivery/months", lambda: otif.summarize_by_month(gold_df), ("month",)),
        Figure(
            "stock/incidents",
            lambda: stock.incident_frequency(gold_df),
            SITE_KEY,
            ranked_by="-stockout_pct",
        ),
        Figure(
            "stock/negative_balance",
            lambda: stock.negative_balance_days(gold_df),
            SITE_KEY,
            ranked_by="-negative_days",
        ),
        Figure(
            "production/utilization",
            lambda: plants.summarize_by_site(gold_df),
            ("plant", *SITE_KEY),
            ranked_by="-avg_utilization",
        ),
        Figure(
            "production/matrix",
            lambda: plants.build_product_plant_matrix(
                rows_with_plant, pivot_plants, digits=4
            ),
            ("product",),
        ),
    ]


def profile(lake: Lake, layer: str, pivot_plants: Sequence[str] = ()) -> DataFrame:
    """Profile a stored layer, write the results to ``<layer>_profile/...`` and return their values.

    Each of ``pivot_plants`` gets its own column in the plant matrices. Silver is compared with stored bronze.
    """
    report_name = f"{layer}_profile"
    with lake.commit() as commit:
        if layer == "bronze":
            publish(commit, report_name, _build_bronze_figures(lake))
        elif layer == "silver":
            publish(commit, report_name, _build_silver_figures(commit, pivot_plants))
        elif layer == "gold":
            with merged_gold(commit) as gold_df:
                publish(commit, report_name, _build_gold_figures(gold_df, pivot_plants))
        else:
            raise ValueError(
                f"layer must be one of {list(layout.LAYERS)}, not {layer!r}"
            )
    return published_values(lake, report_name)
