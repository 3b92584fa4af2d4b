WITH records AS (
    FROM ${export_records} JOIN extract_lines USING (file_id, line_no)
), cells AS (
    SELECT file_id, line.line_no, lower(unnest(header.fields)) AS name, unnest(line.fields) AS text
    FROM records AS line JOIN records AS header USING (file_id)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.line_text <> header.line_text
      AND line.well_formed AND len(line.fields) = len(header.fields)
), judged AS (
    SELECT *, text SIMILAR TO '[+-]?\d+' AND try_cast(text AS INT) NOTNULL AS is_int,
           text SIMILAR TO '[+-]?\d+' AND try_cast(text AS BIGINT) NOTNULL AS is_bigint,
           text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS is_double,
           text SIMILAR TO '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)'
               AND try_cast(text AS TIMESTAMPTZ) NOTNULL AS is_timestamp
    FROM cells
    WHERE text <> ''
), declared AS (
    SELECT file_id, column_name, data_type AS expected_type, replace(column_name, '_', '') AS name
    FROM ${extract_schema_check},
         (WITH appointments_raw AS (FROM ${load_raw_extract}) FROM ${table_shape})
    WHERE accepted
), compared AS (
    SELECT *, NOT CASE expected_type WHEN 'int' THEN is_int WHEN 'bigint' THEN is_bigint
                       WHEN 'double' THEN is_double WHEN 'timestamp' THEN is_timestamp END AS misfit
    FROM declared LEFT JOIN judged USING (file_id, name)
)
SELECT file_id, column_name, expected_type,
       CASE WHEN min(is_int) THEN 'int' WHEN min(is_bigint) THEN 'bigint'
            WHEN min(is_double) THEN 'double' WHEN min(is_timestamp) THEN 'timestamp'
            WHEN count(text) > 0 THEN 'string' END AS observed_type,
       count(text) AS filled_values, count(*) FILTER (misfit) AS misfit_values,
       min(line_no) FILTER (misfit) AS first_misfit_line, misfit_values = 0 AS compatible
FROM compared
GROUP BY file_id, column_name, expected_type
