"""Sources and sinks: table reads, raw landing, CSV, JDBC and the forecast fetch."""
