WITH members AS (
    SELECT 1 AS pass_no, state, zip, house_number, source FROM clean_records WHERE house_number IS NOT NULL
    UNION ALL SELECT 2, state, zip, NULL, source FROM leftover_records
), sized AS (
    SELECT pass_no, state, zip, house_number,
        count(*) FILTER (source <> 'anchor') AS externals, count(*) FILTER (source = 'anchor') AS anchors
    FROM members WHERE zip IS NOT NULL GROUP BY ALL
)
SELECT *, externals * anchors AS pairs, pairs / sum(externals * anchors) OVER (PARTITION BY pass_no) AS pair_share
FROM sized
WHERE externals * anchors > 0
