"""Test routine workflows through the command-line interface."""

from __future__ import annotations

import pytest

from quayside.cli import main
from quayside.queries.catalog import WORST_FIRST_SORT_KEYS
from quayside.queries.statements import statement
from quayside.schemas import INVENTORY_UPDATES, ORDER_UPDATES
from tests.support import run_sql, sample_extract


def test_rankings_are_printed_worst_first(spark, capsys):
    extract_dir = sample_extract("sf0.001")
    rankings = {
        name: run_sql(extract_dir, f"FROM ({statement(name)}) ORDER BY {sort_keys}")
        for name, sort_keys in WORST_FIRST_SORT_KEYS.items()
    }
    main(["query", "otif_by_region", "--data", extract_dir])
    printed_column = [
        line.split("|")[1].strip()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    assert printed_column == [
        "region",
        *rankings["otif_by_region"]["region"].to_pylist(),
    ]
