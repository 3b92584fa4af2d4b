SELECT appointment_id, patient_id, pattern, previous_day, appointment_day, gap_days,
       diff_low_income, diff_hypertension, diff_diabetes, diff_substance_use_disorder,
       diff_disability,
       condition_changed AS any_change
FROM ${consecutive_visits}
WHERE visits >= 3 AND gap_days > 20 AND pattern IN ('noshow_show', 'show_show')
