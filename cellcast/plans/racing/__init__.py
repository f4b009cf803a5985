"""Motor-racing laps enriched with weather and telemetry."""
