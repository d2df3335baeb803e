"""Writers: Parquet (plain and partitioned), CSV, dated exports, catalog tables and JDBC."""

__all__ = [
]
