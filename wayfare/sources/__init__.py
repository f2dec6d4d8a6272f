"""Readers and writers: Parquet tables with declared schemas, delimited text,
search documents, period-partitioned tables, JDBC and SAS7BDAT files."""
