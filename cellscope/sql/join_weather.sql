-- Current quality rows with the day's national weather (left join on the date).
WITH q AS ({curated_quality}), w AS ({daily_weather})
SELECT q.area_id, q.measure_date, q.region_name, q.total_traffic_gb, q.call_drop_rate,
       w.avg_temperature, w.max_temperature, w.min_temperature, w.avg_rainfall, w.avg_humidity,
       w.avg_sunlight_hours, w.total_snowfall, w.avg_wind_speed
FROM q LEFT JOIN w ON q.measure_date = w.weather_date
