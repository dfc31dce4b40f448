"""Table scans, the raw transaction topic, and the sinks jobs write to."""
