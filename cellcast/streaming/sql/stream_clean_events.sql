-- uses: uncapped_events
SELECT * FROM uncapped_events
