"""Sources and sinks: landed raw tables, files, API pages and exports."""
