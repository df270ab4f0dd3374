"""Sources and sinks: input tables, topics, message formats and result tables."""
