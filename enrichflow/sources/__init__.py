"""Readers: project tables, literal tables, integer sequences, Avro files and SQL queries."""
from enrichflow.sources.query import materialize, read_query
from enrichflow.sources.tables import inline_table, read_table, sequence

__all__ = [ "materialize", "read_query",
           "inline_table", "read_table", "sequence"]
