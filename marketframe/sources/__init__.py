"""Sources and sinks: landed tables, CSV files, the result store and relational databases."""
