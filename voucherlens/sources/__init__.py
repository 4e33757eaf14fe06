"""Sources and sinks: raw tables, CSV extracts, full-refresh loads, views, the report."""

from voucherlens.sources.tables import (RawTables, load_raw_tables, raw_tables_from_names,
                                        read_raw_table, register_raw_tables, source_scan)

__all__ = ["RawTables", "load_raw_tables", "raw_tables_from_names", "read_raw_table",
           "register_raw_tables", "source_scan"]
