WITH worded AS (
    SELECT DISTINCT state, source, source_id, city, unnest(regexp_extract_all(name, '[^\pZ\t-\r\x85]+')) AS word
    FROM clean_records
), weighted AS (
    SELECT *, pow(ln((SELECT count(*) FROM clean_records) / count(*) OVER (PARTITION BY word)), 2) AS square
    FROM worded
), terms AS MATERIALIZED (
    SELECT *, sum(square) OVER (PARTITION BY state, source, source_id) AS mass FROM weighted
), paired AS (
    SELECT state, p.source, p.source_id, a.source_id AS anchor_id,
        round(sum(p.square) / sqrt(max(p.mass) * max(a.mass)), 9) AS cosine
    FROM (SELECT * FROM terms SEMI JOIN new_prospects USING (state, source, source_id)) p
    JOIN terms a USING (state, city, word)
    WHERE a.source = 'anchor' AND city <> '' AND p.mass * a.mass > 0
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY state, source, source_id) AS candidates
FROM paired
WHERE cosine >= 0.8
QUALIFY row_number() OVER (PARTITION BY state, source, source_id ORDER BY cosine DESC, anchor_id) = 1
