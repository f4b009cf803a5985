-- uses: lap_telemetry_summary
SELECT * FROM lap_telemetry_summary WHERE n_samples > 0
