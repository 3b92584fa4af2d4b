SELECT file_id, line_no,
       regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_formed,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM extract_lines
WHERE line_text <> ''
