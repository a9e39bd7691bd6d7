"""Sources and sinks: landing-file scans, Parquet tables, catalog and shares."""
