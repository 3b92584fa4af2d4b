SELECT ['clinic_month', 'clinic', 'month', 'total'][grouping(clinic_name, month_start) + 1]
    AS grain,
       clinic_name, month_start,
       count(*) AS finance_appointments,
       avg((no_show IS TRUE)::INT) AS finance_no_show_rate,
       avg((no_show IS FALSE)::INT) AS finance_utilization_rate,
       count(*) FILTER (NOT same_day_appointment) AS operations_appointments,
       avg((no_show IS TRUE)::INT) FILTER (NOT same_day_appointment) AS operations_no_show_rate,
       avg((no_show IS FALSE)::INT) FILTER (NOT same_day_appointment) AS operations_utilization_rate
FROM (SELECT *, make_date(year, month, 1) AS month_start FROM ${appointments_mart})
GROUP BY CUBE (clinic_name, month_start)
HAVING count(*) > 0
