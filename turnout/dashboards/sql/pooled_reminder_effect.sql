WITH visits AS (
    SELECT *, CASE WHEN same_day_appointment THEN 0 WHEN lead_time_days = 0 THEN 1
                   WHEN lead_time_days <= 7 THEN 2 WHEN lead_time_days <= 30 THEN 3
                   WHEN lead_time_days <= 60 THEN 4 ELSE 5 END AS bucket,
           unnest(['nothing', 'lead_time', 'lead_time_and_clinic']) AS adjusted_for
    FROM ${appointments_mart}
    WHERE sms_sent IS NOT NULL AND no_show IS NOT NULL
), strata AS (
    SELECT adjusted_for, count(*) AS n,
           count(*) FILTER (sms_sent) / n * count(*) FILTER (NOT sms_sent) AS weight,
           avg(no_show::INT) FILTER (sms_sent) AS reminded,
           avg(no_show::INT) FILTER (NOT sms_sent) AS unreminded
    FROM visits
    GROUP BY adjusted_for, if(adjusted_for <> 'nothing', bucket, NULL),
             if(adjusted_for = 'lead_time_and_clinic', clinic_name, NULL)
)
SELECT adjusted_for, count(*) FILTER (weight > 0) AS compared_strata,
       sum(if(weight > 0, n, 0))::BIGINT AS compared_appointments,
       sum(weight * (reminded - unreminded)) / nullif(sum(weight), 0) AS rate_difference,
       sum(weight * reminded * (1 - unreminded))
           / nullif(sum(weight * unreminded * (1 - reminded)), 0) AS odds_ratio
FROM strata
GROUP BY adjusted_for
