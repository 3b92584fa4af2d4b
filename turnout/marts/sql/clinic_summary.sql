WITH counts AS (
    SELECT clinic_name, count(*) AS booked, count(DISTINCT patient_id) AS patients,
           sum(no_show::INT) AS missed, sum(is_utilized::INT) AS attended,
           list(round(100 * lead_time_days)) FILTER (NOT same_day_appointment) AS leads
    FROM ${appointments_mart}
    GROUP BY ALL
)
SELECT clinic_name, booked AS total_appointments, patients AS total_patients,
       missed::BIGINT AS no_show_count,
       round(1000 * missed / booked) / 10 AS no_show_rate_pct,
       round(1000 * attended / booked) / 10 AS utilization_rate_pct,
       round(list_sum(leads) / (10 * len(leads))) / 10 AS avg_scheduled_lead_time_days
FROM counts
