WITH expectations AS (
    SELECT clinic_name, (no_show IS TRUE)::INT AS missed,
           if(same_day_appointment, -1,
               len([edge FOR edge IN [0, 7, 30, 60] IF edge < lead_time_days]))
               AS stratum,
           avg(missed) OVER (PARTITION BY stratum) AS stratum_rate,
           avg(missed) OVER () AS overall_rate
    FROM ${appointments_mart}
)
SELECT clinic_name, count(*) AS appointments, sum(missed)::BIGINT AS no_shows,
       fsum(stratum_rate) AS expected_no_shows,
       no_shows / nullif(expected_no_shows, 0) AS observed_to_expected,
       observed_to_expected * any_value(overall_rate) AS adjusted_rate
FROM expectations
GROUP BY clinic_name
