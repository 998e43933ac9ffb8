"""Sources and sinks for readings: tables, CSV exports, brokers and databases."""
