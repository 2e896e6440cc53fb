"""Derived warehouse tables, precomputed for dashboards."""

from __future__ import annotations

from functools import partial

from shelftally.analytics.products import fact_product_daily
from shelftally.analytics.sales import sales_cube
from shelftally.analytics.sketches import coverage_sketches
from shelftally.models.staging import rejected_rows
from shelftally.models.star import StoredStarSchema
from shelftally.session import run_concurrently
from shelftally.sources.warehouse import Warehouse


def refresh_derived(warehouse: Warehouse) -> None:
    """Rebuild the dense daily fact table, sales cube, coverage sketches and quarantine table."""
    star = StoredStarSchema(warehouse)
    tables = {
        "fact_product_daily": fact_product_daily(star),
        "sales_cube": sales_cube(star),
        "coverage_sketches": coverage_sketches(star),
        "rejected_products": rejected_rows(warehouse.raw.read()),
    }
    write_tasks = (
        partial(warehouse.table(name).replace, df) for name, df in tables.items()
    )
    run_concurrently(warehouse.spark, *write_tasks)
