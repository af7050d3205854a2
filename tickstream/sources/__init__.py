"""Readers for the landed feed frames, the trade topic, the appended trade
table and the symbol tables, in batch or streaming form."""

from tickstream.sources.tables import (
    kafka_source_options,
    read_frames,
    read_landed_records,
    read_repaired_records,
    read_stored_trades,
    read_symbol_lookups,
    read_topic_records,
    read_watchlist,
    stream_frames,
    stream_table,
    stream_topic_records,
    table_path,
)
