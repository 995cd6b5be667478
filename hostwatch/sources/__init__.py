"""Readers for message tables, topics and log files."""

from hostwatch.sources.logs import number_lines, read_line_table, read_log_files
from hostwatch.sources.tables import TABLES, read_table, table_path
from hostwatch.sources.topics import kafka_options, read_spool, read_topic

__all__ = ["TABLES", "kafka_options", "number_lines", "read_line_table", "read_log_files", "read_spool", "read_table",
           "read_topic", "table_path"]
