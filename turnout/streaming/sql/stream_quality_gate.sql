WITH changes AS (
    SELECT DISTINCT *,
           [low_income, hypertension, diabetes, substance_use_disorder, sms_reminder] AS flags
    FROM appointment_changes
), incomplete AS (
    WITH appointments_raw AS (SELECT * REPLACE (change_id AS appointment_id) FROM changes)
    SELECT appointment_id FROM ${flagged_appointments}
    WHERE patient_id IS NULL OR clinic_name IS NULL OR sms_sent IS NULL OR no_show IS NULL
), tested AS MATERIALIZED (
    SELECT *, NOT is_deleted AND change_id IN (FROM incomplete) AS has_null,
           NOT is_deleted AND coalesce(
               list_min(flags) < 0 OR list_max(flags) > 1 OR disability NOT BETWEEN 0 AND 4, false
           ) AS out_of_range
    FROM changes
), served AS (
    SELECT DISTINCT ON (appointment_id) * FROM tested WHERE NOT has_null AND NOT out_of_range
    ORDER BY appointment_id, updated_at DESC, change_id DESC
), mart AS (
    WITH appointments_raw AS (FROM served WHERE NOT is_deleted)
    SELECT appointment_id FROM ${appointments_mart}
)
SELECT appointment_id, served.change_id AS served_change_id,
       count(*) FILTER (tested.has_null) AS null_failures,
       count(*) FILTER (tested.out_of_range) AS range_failures,
       last(tested.has_null OR tested.out_of_range ORDER BY tested.updated_at, tested.change_id)
           AS held_back,
       appointment_id IN (FROM mart) AS in_mart
FROM tested LEFT JOIN served USING (appointment_id)
GROUP BY appointment_id, served.change_id
