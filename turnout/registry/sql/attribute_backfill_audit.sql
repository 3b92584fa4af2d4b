WITH history AS (
    SELECT *, [low_income, hypertension, diabetes, substance_use_disorder, disability]::VARCHAR
                  AS profile
    FROM ${patient_history}
), profiles AS (
    SELECT clinic_name, booked.profile AS at_booking, latest.profile AS today,
           [mart.low_income, mart.hypertension, mart.diabetes, mart.substance_use_disorder,
            mart.disability]::VARCHAR AS own
    FROM ${appointments_mart} AS mart
    ASOF LEFT JOIN history AS booked
        ON patient_id::VARCHAR = booked.patient_no AND scheduled_at >= booked.valid_from
    LEFT JOIN history AS latest ON latest.patient_no = booked.patient_no AND latest.is_current
)
SELECT clinic_name, count(*) AS appointments, count(at_booking) AS matched,
       count(*) FILTER (at_booking <> today) AS informative,
       count(*) FILTER (at_booking <> today AND own = at_booking) AS as_booked,
       count(*) FILTER (at_booking <> today AND own = today) AS as_current,
       informative - as_booked - as_current AS neither,
       as_current / nullif(informative, 0) AS backfilled_share
FROM profiles
GROUP BY clinic_name
