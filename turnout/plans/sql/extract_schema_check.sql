WITH files AS (
    SELECT file_id, count(*) FILTER (line_no > 1) AS data_lines FROM extract_lines GROUP BY ALL
), headers AS (
    SELECT file_id, data_lines,
           coalesce([lower(field) FOR field IN fields], []) AS names,
           ['appointmentid', 'patientid', 'gender', 'scheduledday', 'appointmentday', 'age',
            'clinic', 'lowincome', 'hypertension', 'diabetes', 'substanceusedisorder',
            'disability', 'smsreminder', 'noshow'] AS expected
    FROM files
    LEFT JOIN (FROM ${export_records} WHERE line_no = 1) USING (file_id)
)
SELECT file_id, len(names)::INT AS header_columns,
       coalesce(array_to_string(list_sort(
           [name FOR name IN expected IF name NOT IN names]), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(
           [name FOR name IN names IF name NOT IN expected])), ','), '') AS unexpected_columns,
       list_sort([name FOR name IN names IF name IN expected]) = list_sort(expected) AS accepted,
       data_lines
FROM headers
