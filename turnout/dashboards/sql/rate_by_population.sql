WITH mart AS (FROM ${appointments_mart}), members AS (
    SELECT *, unnest([if(same_day_appointment, 'walk_in', 'scheduled'), 'all']) AS population
        FROM mart
)
SELECT population, count(appointment_id) AS appointments, count(*) FILTER (no_show) AS no_shows,
       count(*) FILTER (sms_sent) AS reminders, no_shows / nullif(appointments, 0) AS no_show_rate,
       appointments / (SELECT nullif(count(*), 0) FROM mart) AS share
FROM unnest(['walk_in', 'scheduled', 'all']) AS populations(population)
LEFT JOIN members USING (population)
GROUP BY population
