WITH numbered AS (SELECT *, row_number() OVER () AS stored_row FROM customers),
rows AS (
    SELECT customer_id, stored_row, region, branch,
           regexp_replace(segment, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS segment FROM numbered),
flagged AS (
    SELECT *, row_number() OVER w = 1 OR segment IS DISTINCT FROM lag(segment) OVER w
              OR region IS DISTINCT FROM lag(region) OVER w OR branch IS DISTINCT FROM lag(branch) OVER w AS begins
    FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY stored_row)),
versions AS (
    SELECT *, CAST(sum(CAST(begins AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY stored_row) AS INTEGER) AS version
    FROM flagged)
SELECT customer_id, version, segment, region, branch, count(*) AS records,
       version = max(version) OVER (PARTITION BY customer_id) AS is_current
FROM versions GROUP BY customer_id, version, segment, region, branch
