-- Period and size of Gold.
SELECT timezone('UTC', min(hour_start)) AS first_record, timezone('UTC', max(hour_start)) AS last_record,
       count(*) AS total_records
FROM hourly_weather
