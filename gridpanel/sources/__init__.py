"""Sources and sinks: raw extract tables, landed JSON payloads, table and CSV writers."""
