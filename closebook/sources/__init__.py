"""Sources and sinks for reading from and writing to storage."""
