"""DataFrame-to-DataFrame operators over telemetry facts, series and results."""
