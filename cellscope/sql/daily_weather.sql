-- National daily weather: JP stations, station-day repeats counted once, metric units.
-- Values are computed exactly in integers (inputs have two decimals) and rounded half
-- away from zero: round(N / D) = sign(N) * ((2 |N| + D) // (2 D)).
WITH station_days AS (
    SELECT DISTINCT * FROM history_day WHERE country = 'JP'
), sums AS (
    SELECT
        date_valid_std AS weather_date,
        sum(CAST(round(avg_temperature_air_2m_f * 100) AS HUGEINT)) AS t_sum,
        count(avg_temperature_air_2m_f) AS t_n,
        CAST(round(max(max_temperature_air_2m_f) * 100) AS HUGEINT) AS t_max,
        CAST(round(min(min_temperature_air_2m_f) * 100) AS HUGEINT) AS t_min,
        sum(CAST(round(tot_precipitation_in * 100) AS HUGEINT)) AS p_sum,
        count(tot_precipitation_in) AS p_n,
        sum(CAST(round(avg_humidity_relative_2m_pct * 100) AS HUGEINT)) AS h_sum,
        count(avg_humidity_relative_2m_pct) AS h_n,
        sum(CAST(round(avg_radiation_solar_total_wpm2 * 100) AS HUGEINT)) AS r_sum,
        count(avg_radiation_solar_total_wpm2) AS r_n,
        sum(CAST(round(tot_snowfall_in * 100) AS HUGEINT)) AS s_sum,
        sum(CAST(round(avg_wind_speed_10m_mph * 100) AS HUGEINT)) AS w_sum,
        count(avg_wind_speed_10m_mph) AS w_n
    FROM station_days
    GROUP BY date_valid_std
), parts AS (
    SELECT
        weather_date,
        (t_sum - 3200 * t_n) * 50 AS t_num, CAST(900 * t_n AS HUGEINT) AS t_den,
        (t_max - 3200) * 50 AS mx_num, (t_min - 3200) * 50 AS mn_num,
        p_sum * 2540 AS p_num, CAST(1000 * p_n AS HUGEINT) AS p_den,
        h_sum * 10 AS h_num, CAST(100 * h_n AS HUGEINT) AS h_den,
        r_sum * 100 AS r_num, CAST(100 * r_n AS HUGEINT) AS r_den,
        s_sum * 2540 AS s_num,
        w_sum * 1609340 AS w_num, CAST(10000000 * w_n AS HUGEINT) AS w_den
    FROM sums
)
SELECT
    weather_date,
    (CASE WHEN t_num < 0 THEN -1 ELSE 1 END) * ((2 * abs(t_num) + t_den) // (2 * t_den)) / 10.0 AS avg_temperature,
    (CASE WHEN mx_num < 0 THEN -1 ELSE 1 END) * ((2 * abs(mx_num) + 900) // 1800) / 10.0 AS max_temperature,
    (CASE WHEN mn_num < 0 THEN -1 ELSE 1 END) * ((2 * abs(mn_num) + 900) // 1800) / 10.0 AS min_temperature,
    ((2 * p_num + p_den) // (2 * p_den)) / 10.0 AS avg_rainfall,
    ((2 * h_num + h_den) // (2 * h_den)) / 10.0 AS avg_humidity,
    ((2 * r_num + r_den) // (2 * r_den)) / 100.0 AS avg_sunlight_hours,
    ((2 * s_num + 1000) // 2000) / 10.0 AS total_snowfall,
    ((2 * w_num + w_den) // (2 * w_den)) / 10.0 AS avg_wind_speed
FROM parts
