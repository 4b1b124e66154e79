-- needs: fact
WITH g AS (
    SELECT regexp_replace(segment, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS segment,
           channel, count(*) AS transactions
    FROM fact GROUP BY 1, 2
), t AS (
    SELECT *, sum(transactions) OVER (PARTITION BY segment) AS segment_rows FROM g
)
SELECT segment, channel, transactions,
       CAST(CAST((2 * transactions * 1000 + segment_rows) // (2 * segment_rows) AS DECIMAL(38,0)) / 10
            AS DECIMAL(20,1)) AS share_pct
FROM t
