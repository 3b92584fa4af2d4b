SELECT 'clinic_ranking' AS panel, clinic_name, '' AS item,
       no_show_rate AS value, appointments AS support
FROM ${clinic_ranking}
UNION ALL
SELECT 'clinic_quarterly_trend', clinic_name, year || '/' || quarter, no_show_rate, appointments
FROM ${clinic_quarterly_trend}
UNION ALL
SELECT 'dashboard_lead_buckets', NULL, lead_time_bucket, no_show_rate, appointments
FROM ${dashboard_lead_buckets}
UNION ALL
SELECT 'stratified_sms_effect', NULL, concat_ws('/', stratifier, stratum),
       rate_difference, sms_appointments
FROM ${stratified_sms_effect}
UNION ALL
SELECT 'clinic_risk_profile', clinic_name, '', avg_risk_score, patients
FROM ${clinic_risk_profile}
UNION ALL
SELECT 'named_measures', clinic_name, concat_ws('/', grain, month_start),
       operations_no_show_rate, operations_appointments
FROM ${named_measures}
