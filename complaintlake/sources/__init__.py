"""Readers and writers: the complaint feed, code tables, feed pages and stage tables."""

from complaintlake.sources.tables import (
    CodeTable,
    code_table_from,
    load_category_codes,
    load_code_table,
    load_disposition_codes,
    read_csv_snapshot,
    read_raw_complaints,
    read_raw_csv,
    read_table,
    replace_table,
    write_csv_snapshot,
)

__all__ = [
    "CodeTable",
    "code_table_from",
    "load_category_codes",
    "load_code_table",
    "load_disposition_codes",
    "read_csv_snapshot",
    "read_raw_complaints",
    "read_raw_csv",
    "read_table",
    "replace_table",
    "write_csv_snapshot",
]
