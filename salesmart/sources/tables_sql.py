"""Reference SQL (DuckDB dialect) for the row counts of the source tables."""

from salesmart.sources.schemas import SOURCE_TABLES

LOAD_SOURCES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_TABLES
)
