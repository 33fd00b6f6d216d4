"""Typed readers for the input tables and idempotent writers for job outputs."""

from pulseboard.sources.tables import (
    FEED_SCHEMA, MESSAGE_SCHEMA, RETAIL_SCHEMA, GAME_SCHEMA, REVENUE_SCHEMA, TRIAL_SCHEMA,
    SchemaMismatch, check_schema, read_event_range, read_table, table_path,
)
from pulseboard.sources.text import read_csv, read_locale_csv, read_tsv

__all__ = [
    "FEED_SCHEMA", "MESSAGE_SCHEMA", "RETAIL_SCHEMA", "GAME_SCHEMA", "REVENUE_SCHEMA", "TRIAL_SCHEMA",
    "SchemaMismatch", "check_schema", "read_event_range", "read_table", "table_path",
    "read_csv", "read_locale_csv", "read_tsv",
    
]
