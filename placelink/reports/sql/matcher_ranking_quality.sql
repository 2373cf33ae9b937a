WITH versions AS MATERIALIZED (
    SELECT 1 AS model_version, pass_no, is_match, probability FROM ${scored_examples version=1}
    UNION ALL SELECT 2, pass_no, is_match, probability FROM ${scored_examples version=2}
), duels AS (
    SELECT model_version, pass_no, avg((sign(t.probability - f.probability) + 1) / 2) AS roc_auc
    FROM versions t JOIN versions f USING (model_version, pass_no)
    WHERE t.is_match AND NOT f.is_match GROUP BY ALL
)
SELECT model_version, pass_no, count(is_match) AS examples, count(*) FILTER (is_match) AS matches, roc_auc,
    avg(pow(probability - is_match::INTEGER, 2)) AS brier
FROM (VALUES (1, 1), (1, 2), (2, 1), (2, 2)) models(model_version, pass_no)
LEFT JOIN versions USING (model_version, pass_no)
LEFT JOIN duels USING (model_version, pass_no)
GROUP BY ALL
