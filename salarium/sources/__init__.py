"""Sources and sinks: layers in the catalogue, CSV landing, CSV export and read-back."""

from salarium.sources.csv import (
    export_csv,
    land_raw_csv,
    publish_csv,
    read_published_csv,
    write_data_dictionary,
)
from salarium.sources.layers import (
    append_rows,
    export_parquet,
    replace_table,
    save_version,
    scan_parquet,
    switch_layers,
    work_dir,
)

__all__ = [
    "append_rows",
    "export_csv",
    "export_parquet",
    "land_raw_csv",
    "publish_csv",
    "read_published_csv",
    "replace_table",
    "save_version",
    "scan_parquet",
    "switch_layers",
    "work_dir",
    "write_data_dictionary",
]
