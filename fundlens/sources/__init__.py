"""Sources and sinks: delimited text readers and writers, Parquet inputs."""

from fundlens.sources.delimited import (
    LATIN_1,
    csv_view,
    infer_column_types,
    null_tokens,
    read_csv,
    read_delimited,
    read_inferred,
    read_tsv,
    write_csv,
    write_delimited,
)
from fundlens.sources.tables import (
    TABLES,
    fresh_folder,
    read_inputs,
    read_table,
    shared_folder,
    table_path,
)

__all__ = [
    "LATIN_1",
    "TABLES",
    "csv_view",
    "fresh_folder",
    "infer_column_types",
    "null_tokens",
    "read_csv",
    "read_delimited",
    "read_inferred",
    "read_inputs",
    "read_table",
    "read_tsv",
    "shared_folder",
    "table_path",
    "write_csv",
    "write_delimited",
]
