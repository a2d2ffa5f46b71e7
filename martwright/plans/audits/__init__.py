"""Cross-warehouse audits of files, tables, duplicate keys and late-arriving rows."""
