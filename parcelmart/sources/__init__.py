"""Sources and sinks: raw tables, the CSV export, document collections and table writes."""
