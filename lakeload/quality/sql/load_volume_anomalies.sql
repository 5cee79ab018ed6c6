WITH loaded AS (
    SELECT CAST(landed_at AS DATE) AS load_dt, count(*) AS size FROM order_feed GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(load_dt), max(load_dt), INTERVAL 1 DAY))::DATE AS load_dt
    FROM loaded
), days AS (
    SELECT load_dt, coalesce(size, 0) AS row_count,
           (SELECT median(other.size) FROM loaded AS other
            WHERE other.load_dt <> calendar.load_dt
              AND dayofweek(other.load_dt) = dayofweek(calendar.load_dt)) AS usual_rows
    FROM calendar LEFT JOIN loaded USING (load_dt)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN usual_rows IS NULL THEN 'unknown'
               WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 1.5 THEN 'high' ELSE 'ok' END AS verdict
FROM days
