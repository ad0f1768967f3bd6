"""Readers: topic records, line files, job profiles and plain tables."""

from tallystream.sources.tables import read_table
from tallystream.sources.topics import (
    RAW_COLUMNS,
    message_values,
    parse_topic_list,
    read_signal_topics,
    rebalance,
    union_all,
)
from tallystream.sources.profiles import JobProfile, load_profile

__all__ = [
    "RAW_COLUMNS",
    "JobProfile",
    "load_profile",
    "parse_topic_list",
    "read_table",
    "rebalance",
    "union_all",
]
