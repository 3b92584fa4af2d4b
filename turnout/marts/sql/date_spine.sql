SELECT day AS full_date, year(day)::INT AS year, quarter(day)::INT AS quarter,
       month(day)::INT AS month, strftime(day, '%B') AS month_name,
       week(day)::INT AS week_of_year, isodow(day)::INT AS day_of_week,
       strftime(day, '%A') AS day_name
FROM (SELECT DATE '2015-01-01' + n::INT AS day FROM range(5480) AS days(n))
