"""Table and document names for each layer of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.schemas import CORE_DATASETS
from quayside.sources.lake import Snapshot

QUALITY_REPORT = "bronze/quality_report.json"
FILE_VERDICTS = "inbox/verdicts"
QUARANTINE = "inbox/quarantine"
SILVER_ORDERS = "silver/orders"
SILVER_PRODUCTION = "silver/production"
SILVER_INVENTORY = "silver/inventory"
DISTINCT_ORDERS = "silver/distinct_orders"
DEDUP_REPORT = "silver/copies_removed.json"
OBT = "gold/obt"
EXPOSED_ORDERS = "gold/exposed_orders"
SITE_MONTHS = "gold/site_months"
PUBLISHED_OBT = "published/obt"

# The date column used to partition each silver table by month.
SILVER_DATE_COLUMNS = {
    SILVER_ORDERS: "order_date",
    SILVER_PRODUCTION: "date",
    SILVER_INVENTORY: "date",
}

LAYERS = {
    "bronze": tuple(f"bronze/{dataset.name}" for dataset in CORE_DATASETS),
    "silver": (SILVER_ORDERS, SILVER_PRODUCTION, SILVER_INVENTORY),
    "gold": (OBT,),
}


def get_ledger_table(table: str) -> str:
    """Return the name of the ledger that stores the last change record applied to each key of ``table``."""
    return f"ledger/{table}"


def read_layer(snapshot: Snapshot, layer: str) -> dict[str, DataFrame]:
    """Read a layer's tables, keyed by short name, such as ``orders``."""
    return {
        name.removeprefix(f"{layer}/"): snapshot.read(name) for name in LAYERS[layer]
    }


def is_stale(snapshot: Snapshot, table: str) -> bool:
    """Return whether a table derived from silver is missing or older than any of the silver tables."""
    return snapshot.written_at(table) < max(map(snapshot.written_at, LAYERS["silver"]))


def require_current_gold(snapshot: Snapshot) -> None:
    """Raise if gold is missing or stale, since its metrics would be inconsistent with silver."""
    if is_stale(snapshot, OBT) or SITE_MONTHS not in snapshot:
        raise RuntimeError("The gold table is missing or behind silver; build it first")


def read_current_gold(snapshot: Snapshot) -> DataFrame:
    """Read the gold table after checking that it is up to date with silver."""
    require_current_gold(snapshot)
    return snapshot.read(OBT)
