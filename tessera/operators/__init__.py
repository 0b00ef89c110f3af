"""DataFrame transforms: ratings statistics and rankings, telemetry summaries and windows, profiles, running counts."""
