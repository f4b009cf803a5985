-- uses: uncapped_events
SELECT event_id, date_start, if(year(date_start) < 2022, 'train', 'test') AS split FROM uncapped_events
