WITH counts AS (
    SELECT clinic_name, count(DISTINCT patient_id) AS patients,
           [count(DISTINCT patient_id) FILTER (low_income = 1),
            count(DISTINCT patient_id) FILTER (hypertension = 1),
            count(DISTINCT patient_id) FILTER (diabetes = 1),
            count(DISTINCT patient_id) FILTER (substance_use_disorder = 1)] AS flagged
    FROM ${appointments_mart}
    WHERE clinic_name IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY clinic_name
)
SELECT clinic_name, patients,
       flagged[1] / patients AS low_income_share, flagged[2] / patients AS hypertension_share,
       flagged[3] / patients AS diabetes_share,
       flagged[4] / patients AS substance_use_disorder_share,
       list_sum(flagged) / patients AS avg_risk_score,
       (rank() OVER (ORDER BY avg_risk_score DESC))::INT AS risk_rank
FROM counts
