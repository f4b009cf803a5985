-- uses: lap_enrichment
SELECT meeting_id, session_type, season, count(*) AS n_laps, count(DISTINCT driver) AS n_drivers,
       min(lap_time_s) AS best_lap_s, avg(track_temp) AS mean_track_temp, avg(avg_speed) AS mean_speed
FROM lap_enrichment
GROUP BY ALL
