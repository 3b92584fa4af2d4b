WITH saves AS (
    SELECT DISTINCT ON (patient_no, updated_at) *,
           to_json((gender, low_income, hypertension, diabetes, substance_use_disorder, disability))
               AS state
    FROM patient_registry
    WHERE patient_no IS NOT NULL
    ORDER BY patient_no, updated_at, record_id DESC
), starts AS (
    FROM saves
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_no ORDER BY updated_at)
)
SELECT patient_no, (row_number() OVER timeline)::INT AS version, updated_at AS valid_from,
       lead(updated_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current,
       gender, low_income, hypertension, diabetes, substance_use_disorder, disability
FROM starts
WINDOW timeline AS (PARTITION BY patient_no ORDER BY updated_at)
