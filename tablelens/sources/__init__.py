"""Sources and sinks: catalogue tables with declared schemas, CSV export lines, result export."""
