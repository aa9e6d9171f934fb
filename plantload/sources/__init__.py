"""Typed scans of the planner's inputs, and the sinks that publish results."""

from plantload.sources.tables import (
    SCHEMAS,
    Tables,
    load_tables,
    read_table,
    scan_demand,
    scan_history,
    scan_production,
    scan_work_orders,
)

__all__ = [
    "SCHEMAS",
    "Tables",
    "load_tables",
    "read_table",
    "scan_demand",
    "scan_history",
    "scan_production",
    "scan_work_orders",
]
