"""Sources and sinks: export listings, CSV and report scans, stored tables."""
