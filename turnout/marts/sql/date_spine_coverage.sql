SELECT calendar.*, count(appointment_id) AS appointments
FROM ${date_spine} AS calendar
LEFT JOIN appointments_raw ON timezone('UTC', appointment_day)::DATE = full_date
GROUP BY ALL
