SELECT *,
       epoch_us(appointment_day) - epoch_us(scheduled_day) AS lead_micros,
       round_even(lead_micros / 864e6, 0) / 100 + 0 AS lead_days,
       timezone('UTC', appointment_day)::DATE < timezone('UTC', scheduled_day)::DATE
           AS earlier_date,
       timezone('UTC', appointment_day)::TIME = TIME '00:00' AS at_midnight,
       no_show IS NOT DISTINCT FROM 'Yes' AS missed,
       CASE no_show WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS outcome
FROM appointments_raw
