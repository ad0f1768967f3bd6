"""Writers: topics, HTTP collector, console, partitioned archives, merged tables."""
