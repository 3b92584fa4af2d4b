WITH objects AS MATERIALIZED (
    SELECT DISTINCT message_id, event_type, try_cast(payload AS JSON) AS body
    FROM appointment_messages
    WHERE json_type(body) = 'OBJECT'
), fields AS (
    SELECT message_id, name, json_type(body -> name) AS kind, (body ->> name) AS text
    FROM (SELECT *, unnest(json_keys(body)) AS name FROM objects)
), mistyped AS (
    SELECT message_id
    FROM fields
    WHERE kind <> 'NULL' AND NOT CASE
        WHEN name = 'AppointmentID' THEN kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) NOTNULL
        WHEN name = 'PatientId' THEN kind LIKE '%BIGINT' OR kind = 'DOUBLE'
        WHEN name = 'is_deleted' THEN kind = 'BOOLEAN'
        WHEN name IN ('Gender', 'Clinic', 'NoShow') THEN kind = 'VARCHAR'
        WHEN name IN ('ScheduledDay', 'AppointmentDay', 'created_at', 'updated_at')
            THEN text SIMILAR TO '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)'
                AND try_cast(text AS TIMESTAMPTZ) NOTNULL
        WHEN name IN ('Age', 'LowIncome', 'Hypertension', 'Diabetes', 'SubstanceUseDisorder',
                      'Disability', 'SMSReminder')
            THEN kind LIKE '%BIGINT' AND try_cast(text AS INT) NOTNULL
    END
), valid AS MATERIALIZED (
    FROM objects ANTI JOIN mistyped USING (message_id)
)
SELECT message_id, event_type,
       (body ->> 'AppointmentID')::BIGINT AS appointment_id,
       (body ->> 'PatientId')::DOUBLE AS patient_id,
       (body ->> 'Gender') AS gender,
       (body ->> 'ScheduledDay')::TIMESTAMPTZ AS scheduled_day,
       (body ->> 'AppointmentDay')::TIMESTAMPTZ AS appointment_day,
       (body ->> 'Age')::INT AS age,
       (body ->> 'Clinic') AS clinic,
       (body ->> 'LowIncome')::INT AS low_income,
       (body ->> 'Hypertension')::INT AS hypertension,
       (body ->> 'Diabetes')::INT AS diabetes,
       (body ->> 'SubstanceUseDisorder')::INT AS substance_use_disorder,
       (body ->> 'Disability')::INT AS disability,
       (body ->> 'SMSReminder')::INT AS sms_reminder,
       (body ->> 'NoShow') AS no_show,
       (body ->> 'created_at')::TIMESTAMPTZ AS created_at,
       (body ->> 'updated_at')::TIMESTAMPTZ AS updated_at,
       (body ->> 'is_deleted')::BOOLEAN AS is_deleted
FROM valid
WHERE appointment_id IS NOT NULL AND updated_at IS NOT NULL
