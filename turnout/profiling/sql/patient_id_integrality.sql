SELECT count(*) AS total_rows,
       count(*) FILTER (patient_id IS NULL OR isnan(patient_id)) AS missing_rows,
       count(*) FILTER (isfinite(patient_id) AND patient_id <> floor(patient_id))
           AS fractional_rows,
       fractional_rows / nullif(total_rows, 0) AS fractional_share,
       fractional_rows = 0 AS safe_to_cast,
       count(DISTINCT patient_id) FILTER (NOT isnan(patient_id)) AS distinct_ids
FROM appointments_raw
