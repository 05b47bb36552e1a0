"""Sources and sinks: table reads, the staging table, export files (CSV and
workbook payloads) and versioned table storage."""
