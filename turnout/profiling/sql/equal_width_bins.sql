-- Bins the relation "fractions" (series, bins, part, whole) of the enclosing statement.
WITH known AS (
    SELECT series, bins, part::HUGEINT AS part, whole, count(*) AS copies
    FROM fractions WHERE part IS NOT NULL AND whole > 0 GROUP BY ALL
), ends AS (
    SELECT series, bins,
           arg_min({'part': part, 'whole': whole}, part / whole) AS low,
           arg_max({'part': part, 'whole': whole}, part / whole) AS high
    FROM known GROUP BY ALL
), ranges AS (
    SELECT series, bins, 2 * lcm(low.whole, high.whole) AS unit,
           if(low.part * high.whole = high.part * low.whole, unit // 2, 0) AS margin,
           low.part * (unit // low.whole) - margin AS start,
           high.part * (unit // high.whole) + margin - start AS width
    FROM ends
), edges AS (
    SELECT series, bins, bin, unit * bins AS denominator,
           start * bins + width * (bin - 1) AS lower, start * bins + width * bin AS upper
    FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM ranges)
)
SELECT series, bin::INT AS bin, lower / denominator AS lo, upper / denominator AS hi,
       coalesce(sum(copies) FILTER (part * denominator >= lower * whole
           AND (part * denominator < upper * whole OR bin = bins)), 0)::BIGINT AS members
FROM edges JOIN known USING (series, bins)
GROUP BY series, bin, lower, upper, denominator
