"""Readers for the batch tables and the message log."""

from leadlake.sources.tables import read_table, table_path
from leadlake.sources.topics import parse_topic_list, topic_messages, topic_source

__all__ = ["read_table", "table_path", "parse_topic_list", "topic_messages", "topic_source"]
