-- The judged pairs that share a pass's blocking keys, with that pass's probability.
WITH same_zip AS (
    SELECT *, e.house_number = a.house_number AS same_number FROM judged_pairs WHERE e.zip = a.zip
), described AS (
    SELECT * FROM ${compared pairs=same_zip}
)
SELECT 1 AS pass_no, * FROM ${scored features=described pass_no=1} WHERE same_number
UNION ALL
SELECT 2, * FROM ${scored features=described pass_no=2}
