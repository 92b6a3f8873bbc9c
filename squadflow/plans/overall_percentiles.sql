-- Exact nearest-rank percentiles of overall per position: smallest v with at least ceil(p * n) values <= v.
WITH vals AS (
    SELECT position, overall FROM roster_raw WHERE position IS NOT NULL AND overall IS NOT NULL
),
levels AS (
    SELECT position, overall, count(*) AS c FROM vals GROUP BY position, overall
),
cum AS (
    SELECT position, overall,
           sum(c) OVER (PARTITION BY position ORDER BY overall) AS cum_rows,
           sum(c) OVER (PARTITION BY position) AS n
    FROM levels
),
ps AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9, 0.99]::DECIMAL(10, 6)[]) AS p)
SELECT c.position, CAST(ps.p AS DOUBLE) AS p, CAST(min(c.overall) AS INTEGER) AS value, CAST(max(c.n) AS BIGINT) AS n
FROM cum c, ps
WHERE c.cum_rows >= ceil(ps.p * c.n)
GROUP BY c.position, ps.p
