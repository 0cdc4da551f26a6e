"""Sources and sinks: input tables, CSV files, the warehouse and model bundles."""
