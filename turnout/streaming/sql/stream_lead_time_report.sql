WITH appointment_changes AS (
    SELECT *, message_id AS change_id FROM ${stream_ingest_messages}
), appointments_raw AS (
    FROM ${newest_changes} WHERE is_deleted IS NOT TRUE
)
FROM ${no_show_by_lead_time}
