SELECT to_timestamp(floor(epoch(published_at) / 900) * 900) AS window_start,
       to_timestamp(floor(epoch(published_at) / 900) * 900 + 900) AS window_end,
       event_type, count(DISTINCT message_id) AS messages, max(published_at) AS last_published_at
FROM appointment_messages
GROUP BY ALL
