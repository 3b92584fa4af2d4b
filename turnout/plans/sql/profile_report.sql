WITH patients AS (FROM ${visits_per_patient}), clinics AS (FROM ${clinic_volumes})
SELECT count(*) AS total_rows, count(DISTINCT appointment_id) AS distinct_appointments,
       total_rows - distinct_appointments AS duplicate_ids,
       (SELECT count(*) FROM patients) AS patients,
       (SELECT count(*) FROM patients WHERE visits > 1) AS repeat_patients,
       (SELECT avg((visits > 1)::INT) FROM patients) AS repeat_share,
       (SELECT max(visits) FROM patients) AS max_visits,
       count(*) FILTER (lead_days < 0) AS negative_leads,
       count(*) FILTER (lead_days >= 0 AND lead_days < 1) AS leads_under_one_day,
       count(*) FILTER (lead_days > 180) AS leads_over_180,
       negative_leads / nullif(total_rows, 0) AS negative_lead_share,
       count(*) FILTER (age < 0) AS age_negative,
       count(*) FILTER (age = 0) AS age_zero,
       count(*) FILTER (age > 110) AS age_over_110,
       (SELECT count(*) FROM clinics) AS clinics,
       (SELECT stddev_samp(appointments) / avg(appointments) FROM clinics) AS clinic_volume_cv,
       avg(outcome) AS no_show_rate
FROM ${raw_with_leads}
