WITH counted AS (
    SELECT state, zip, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, zip)::INTEGER AS zip_rank,
        count(*) AS prospects, count(*) FILTER (phone <> 0) AS with_phone,
        (SELECT count(*) FROM standardize_anchor a WHERE a.state = p.state AND a.zip = p.zip) AS anchors
    FROM new_prospects p
    WHERE regexp_full_match(zip, '[0-9]{5}')
    GROUP BY state, zip
)
SELECT *, prospects / (prospects + anchors) AS untapped_share FROM counted WHERE zip_rank <= 10
