WITH cohort AS (FROM ${newborn_cohort_visits}), tenths AS (
    SELECT attribute,
           round_even(1000 * sum(value) FILTER (member) / count(value) FILTER (member), 0)
               AS inside,
           round_even(1000 * sum(value) FILTER (NOT member) / count(value) FILTER (NOT member), 0)
               AS rest
    FROM (
        SELECT *, true AS member FROM cohort
        UNION ALL
        SELECT *, false FROM ${visits_outside_newborn_cohort}
    ) UNPIVOT (value FOR attribute IN (
        low_income, hypertension, diabetes, substance_use_disorder, disability))
    GROUP BY attribute
)
SELECT attribute, inside / 10 AS cohort_pct, rest / 10 AS rest_pct, (inside - rest) / 10 AS diff_pp,
       (SELECT count(DISTINCT patient_id) FROM cohort) AS cohort_patients,
       (SELECT count(*) FROM cohort) AS cohort_appointments,
       (SELECT count(DISTINCT patient_id) FROM cohort)
           / (SELECT nullif(count(*), 0) FROM ${visits_per_patient}) AS cohort_share
FROM (SELECT flag AS attribute FROM ${flag_names} UNION ALL SELECT 'disability')
LEFT JOIN tenths USING (attribute)
