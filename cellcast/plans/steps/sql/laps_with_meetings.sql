-- uses: lap_enrichment
SELECT lap_id, meeting_id, session_type, event_name, event_date FROM lap_enrichment
