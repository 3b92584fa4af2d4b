WITH counts AS (
    SELECT count(*) AS everything, count(*) FILTER (lead_micros < 0) AS negative,
           count(*) FILTER (lead_micros = 0) AS zero, count(*) FILTER (lead_micros > 0) AS positive,
           count(*) FILTER (lead_micros < 0 AND NOT earlier_date) AS same,
           count(*) FILTER (lead_micros < 0 AND NOT earlier_date AND at_midnight) AS midnight
    FROM ${raw_with_leads}
), listed AS (
    SELECT unnest(['negative', 'zero', 'positive', 'same_date', 'earlier_date', 'at_midnight',
                   'not_midnight']) AS category,
           unnest([negative, zero, positive, same, negative - same, midnight, same - midnight])
               AS row_count,
           unnest([everything, everything, everything, negative, negative, same, same]) AS parent
    FROM counts
)
SELECT category, row_count, row_count / nullif(parent, 0) AS share FROM listed
