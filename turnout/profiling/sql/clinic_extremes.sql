WITH keyed AS (
    SELECT *, unnest(['busiest', 'quietest', 'highest_rate', 'lowest_rate']) AS ranking,
           unnest([-appointments, appointments, -rate, rate]) AS sort_key
    FROM (SELECT *, no_shows / nullif(outcomes, 0) AS rate FROM ${clinic_volumes})
)
SELECT ranking, (row_number() OVER (PARTITION BY ranking ORDER BY sort_key, clinic))::INT
    AS position,
       clinic, appointments,
       round_even(1000 * no_shows / nullif(outcomes, 0), 0) / 1000 AS no_show_rate
FROM keyed
WHERE sort_key IS NOT NULL
QUALIFY position <= if(ranking = 'busiest', 30, 10)
