SELECT load_date, row_count,
       avg(row_count) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS trailing_avg,
       coalesce(row_count < trailing_avg / 2, false) AS anomalous
FROM ${daily_loads}
