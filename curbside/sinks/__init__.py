"""Writers for catalog tables, relational databases and JSON files."""
