"""I/O for release folders, workbooks, Parquet tables and the serving database."""
