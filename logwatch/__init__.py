"""logwatch: detection jobs over endpoint agent logs, on Spark DataFrames and Structured Streaming.

Subpackages:
    sources    readers for tables, text, CSV lines, message topics and declared tables
    functions  column functions (tokenizers, string hash, time, JSON encoding)
    operators  DataFrame -> DataFrame operators (sequence matching, watermarks, changelogs, ...)
    streaming  Structured Streaming runners and stateful operators
    sinks      writers (delimited files, CSV tables, list stores, topics)
    plans      ready-made jobs that read a data folder and return a result DataFrame
"""

__all__ = ["sources", "functions", "operators", "streaming", "sinks", "plans"]
