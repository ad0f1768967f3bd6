"""Reference SQL (DuckDB dialect) for the line-table job."""

READ_KEY_LINES = """
SELECT file_name, line_no, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
FROM key_lines
"""
