SELECT night, run_date::DATE AS run_date, if(night = 5, DATE 'infinity', run_date::DATE) AS sees
FROM (VALUES (1, '2026-01-14'), (2, '2026-01-20'), (3, '2026-02-03'), (4, '2026-02-15'),
             (5, '2026-02-28')) AS listed(night, run_date)
