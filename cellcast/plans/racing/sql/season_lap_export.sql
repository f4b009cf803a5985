-- uses: lap_enrichment
SELECT * EXCLUDE (season) FROM lap_enrichment WHERE season = 2024
