SELECT load_date, to_timestamp(epoch(load_date) + 30 * 3600) AS checked_at,
       max(newest) OVER (ORDER BY load_date) AS newest_updated_at,
       (epoch_us(checked_at) - epoch_us(newest_updated_at)) / 3600e6 AS age_hours,
       CASE WHEN age_hours > 25 THEN 'error' WHEN age_hours > 12 THEN 'warn' ELSE 'pass' END
           AS status
FROM ${daily_loads}
