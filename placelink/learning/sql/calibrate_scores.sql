-- The isotonic fit by its max-min formula: over all spans of probabilities around a point, the greatest
-- over the span's start of the least over its end of the span's share of matches.
WITH levels AS MATERIALIZED (
    SELECT pass_no, probability, count(*) AS examples, count(*) FILTER (is_match) AS matches
    FROM scored_examples GROUP BY ALL
), spans AS (
    SELECT lo.pass_no, lo.probability AS opening, hi.probability,
        sum(hi.matches) OVER growing / sum(hi.examples) OVER growing AS mean
    FROM levels lo JOIN levels hi ON lo.pass_no = hi.pass_no AND lo.probability <= hi.probability
    WINDOW growing AS (PARTITION BY lo.pass_no, lo.probability ORDER BY hi.probability)
), lowest AS (
    SELECT pass_no, probability, min(mean) OVER (PARTITION BY pass_no, opening ORDER BY probability DESC) AS mean
    FROM spans
)
SELECT pass_no, probability, examples, matches, max(mean) AS calibrated
FROM levels JOIN lowest USING (pass_no, probability)
GROUP BY ALL
