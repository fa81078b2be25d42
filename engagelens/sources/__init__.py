"""Reading and writing tables: raw exports (Parquet or CSV), source
contracts, load lineage, full-refresh loads and the layered warehouse."""
