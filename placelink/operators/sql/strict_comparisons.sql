-- The compared pairs of the strict pass.
WITH candidates AS (SELECT * FROM zip_pairs WHERE e.house_number = a.house_number)
SELECT * FROM ${compared pairs=candidates}
