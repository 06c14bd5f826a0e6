"""Sources and sinks: landed tables, the intake bucket's CSV extracts, and the
store of cleaned rows."""
