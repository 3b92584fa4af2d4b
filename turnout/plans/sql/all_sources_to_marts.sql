WITH valid AS (
    SELECT 'extract' AS source, * FROM appointments_raw
    UNION ALL BY NAME SELECT 'export' AS source, * FROM ${loadable_lines}
    UNION ALL BY NAME SELECT 'feed' AS source, * FROM appointment_changes
    UNION ALL BY NAME
    SELECT 'bus' AS source, parsed.*
    FROM appointment_messages JOIN ${stream_ingest_messages} AS parsed USING (message_id)
), ranked AS (
    SELECT *, timezone('UTC', appointment_day)::DATE AS visit, row_number() OVER (
        PARTITION BY appointment_id
        ORDER BY updated_at DESC NULLS LAST, message_id DESC NULLS LAST, change_id DESC,
                 file_id DESC NULLS LAST, line_no DESC
    ) AS place
    FROM valid
), judged AS MATERIALIZED (
    SELECT source, no_show, CASE
        WHEN place > 1 THEN 'superseded'
        WHEN is_deleted THEN 'cancelled'
        WHEN (age >= 0 AND visit >= timezone('UTC', scheduled_day)::DATE) IS NOT TRUE THEN 'unclean'
        WHEN visit NOT BETWEEN '2014-01-01' AND '2026-12-31' THEN 'outside_calendar'
        ELSE 'kept' END AS fate
    FROM ranked
), given(source, size) AS (
    VALUES ('extract', (SELECT count(*) FROM appointments_raw)),
           ('export', (SELECT count(*) FROM extract_lines WHERE line_no > 1)),
           ('feed', (SELECT count(*) FROM appointment_changes)),
           ('bus', (SELECT count(*) FROM appointment_messages))
)
SELECT source, listed AS fate,
       if(listed = 'rejected', size - count(judged.fate), count(*) FILTER (judged.fate = listed))
           AS row_count,
       count(*) FILTER (listed = 'kept' AND judged.fate = 'kept' AND lower(no_show) = 'yes')
           AS no_shows
FROM given LEFT JOIN judged USING (source),
     unnest(['rejected', 'superseded', 'cancelled', 'unclean', 'outside_calendar', 'kept'])
         AS fates(listed)
GROUP BY source, size, listed
