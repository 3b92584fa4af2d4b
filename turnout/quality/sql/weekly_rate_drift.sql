WITH weeks AS (
    SELECT date_trunc('week', timezone('UTC', appointment_at))::DATE AS week_start,
           count(*) AS appointments, count(*) FILTER (no_show) AS no_shows,
           100 * no_shows / appointments AS no_show_rate_pct
    FROM ${appointments_mart}
    GROUP BY week_start
)
SELECT this.*, previous.no_show_rate_pct AS previous_rate_pct,
       coalesce(100 * abs(this.no_shows * previous.appointments - previous.no_shows * this.appointments)
                > 3 * this.appointments * previous.appointments, false) AS drifted
FROM weeks AS this LEFT JOIN weeks AS previous ON previous.week_start = this.week_start - 7
