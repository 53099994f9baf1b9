"""Data sources and sinks: the change log, the data lake and stored tables."""
