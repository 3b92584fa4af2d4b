WITH strata AS (
    SELECT unnest(['low_income', 'hypertension']) AS stratifier,
           unnest([low_income, hypertension])::VARCHAR AS stratum, sms_sent, no_show
    FROM ${appointments_mart}
    UNION ALL
    SELECT 'lead_time', bucket, sms_sent, no_show FROM ${scheduled_with_lead_bucket}
)
SELECT stratifier, stratum, count(*) FILTER (sms_sent) AS sms_appointments,
       count(*) FILTER (NOT sms_sent) AS no_sms_appointments,
       avg((no_show IS TRUE)::INT) FILTER (sms_sent) AS sms_rate,
       avg((no_show IS TRUE)::INT) FILTER (NOT sms_sent) AS no_sms_rate,
       sms_rate - no_sms_rate AS rate_difference
FROM strata
WHERE sms_sent IS NOT NULL AND stratum IS NOT NULL
GROUP BY stratifier, stratum
