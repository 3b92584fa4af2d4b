SELECT file_id, accepted, data_lines, coalesce(lines, 0) AS loadable_lines,
       data_lines - loadable_lines AS lost_lines
FROM ${extract_schema_check}
LEFT JOIN (SELECT file_id, count(*) AS lines FROM ${loadable_lines} GROUP BY ALL) USING (file_id)
