"""Sources and sinks: declared schemas, table readers, CSV/text/Parquet writers
and the keyed merge used to absorb retried score batches."""

from labelkit.sources.tables import SCHEMAS, check_schema, read_table, table_path

__all__ = ["SCHEMAS", "check_schema", "read_table", "table_path"]
