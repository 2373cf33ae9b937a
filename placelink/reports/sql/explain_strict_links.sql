WITH linked AS MATERIALIZED (
    SELECT * FROM strict_comparisons SEMI JOIN link_strict_pass USING (state, source, source_id, anchor_id)
), masked AS (
    SELECT * REPLACE (
        name_sim * (subset & 1) AS name_sim, street_sim * (subset >> 1 & 1) AS street_sim,
        phone_sim * (subset >> 2 & 1) AS phone_sim, lat_eq * (subset >> 3 & 1) AS lat_eq,
        lon_eq * (subset >> 4 & 1) AS lon_eq, category_sim * (subset >> 5 & 1) AS category_sim
    )
    FROM linked, range(64) subsets(subset)
), worths AS MATERIALIZED (
    SELECT state, source, source_id, list(margin ORDER BY subset) AS worth
    FROM ${scored features=masked pass_no=1} GROUP BY ALL
), spread AS (
    SELECT state, source, source_id, anchor_id, unnest([1, 2, 4, 8, 16, 32]) AS flag,
        unnest(['name_sim', 'street_sim', 'phone_sim', 'lat_eq', 'lon_eq', 'category_sim']) AS feature,
        unnest([name_sim, street_sim, phone_sim, lat_eq, lon_eq, category_sim]) AS feature_value
    FROM linked
)
SELECT state, source, source_id, anchor_id, feature, feature_value, worth[1] AS base_margin,
    round(list_sum(list_transform(list_filter(range(64), lambda s: s & flag = 0), lambda s:
        [120, 24, 12, 12, 24, 120][bit_count(s) + 1] * (worth[s + flag + 1] - worth[s + 1])
    )) / 720, 9) AS contribution
FROM spread JOIN worths USING (state, source, source_id)
