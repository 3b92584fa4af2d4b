WITH records AS (FROM ${export_records}), cells AS (
    SELECT file_id, line.line_no, lower(unnest(header.fields)) AS name,
           nullif(unnest(line.fields), '') AS text
    FROM records AS line
    JOIN records AS header USING (file_id)
    JOIN ${extract_schema_check} USING (file_id)
    WHERE accepted AND header.line_no = 1 AND line.line_no > 1
      AND line.well_formed AND len(line.fields) = len(header.fields)
), lines AS (
    SELECT file_id, line_no, map(list(name), list(text)) AS field
    FROM cells
    WHERE name IN ('appointmentid', 'patientid', 'gender', 'scheduledday', 'appointmentday', 'age',
                   'clinic', 'lowincome', 'hypertension', 'diabetes', 'substanceusedisorder',
                   'disability', 'smsreminder', 'noshow')
    GROUP BY file_id, line_no
    HAVING bool_and(CASE
        WHEN text IS NULL OR name IN ('gender', 'clinic', 'noshow') THEN true
        WHEN name = 'patientid'
            THEN text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        WHEN name LIKE '%day'
            THEN text SIMILAR TO '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)'
                AND try_cast(text AS TIMESTAMPTZ) NOTNULL
        WHEN name = 'appointmentid'
            THEN text SIMILAR TO '[+-]?\d+' AND try_cast(text AS BIGINT) NOTNULL
        ELSE text SIMILAR TO '[+-]?\d+' AND try_cast(text AS INT) NOTNULL
    END)
)
SELECT file_id, line_no,
       field['appointmentid']::BIGINT AS appointment_id, field['patientid']::DOUBLE AS patient_id,
       field['gender'] AS gender, field['scheduledday']::TIMESTAMPTZ AS scheduled_day,
       field['appointmentday']::TIMESTAMPTZ AS appointment_day, field['age']::INT AS age,
       field['clinic'] AS clinic, field['lowincome']::INT AS low_income,
       field['hypertension']::INT AS hypertension, field['diabetes']::INT AS diabetes,
       field['substanceusedisorder']::INT AS substance_use_disorder,
       field['disability']::INT AS disability, field['smsreminder']::INT AS sms_reminder,
       field['noshow'] AS no_show
FROM lines
