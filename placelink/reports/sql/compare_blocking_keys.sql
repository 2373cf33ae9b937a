WITH key_sets AS (
    SELECT unnest(['state', 'state+city', 'state+zip', 'state+city+house_number', 'state+zip+house_number',
        'state+zip+street']) AS key_set
), keyed AS MATERIALIZED (
    SELECT key_set, state, source, source_id, list_transform(string_split(key_set, '+'), lambda part:
        MAP {'state': state, 'city': city, 'zip': zip, 'house_number': house_number, 'street': street}[part]
    ) AS block_key
    FROM clean_records, key_sets
), sized AS (
    SELECT key_set, count(*) FILTER (source = 'anchor') * count(*) FILTER (source <> 'anchor') AS cost
    FROM keyed WHERE list_count(block_key) = len(block_key) GROUP BY key_set, block_key HAVING cost > 0
), kept AS (
    SELECT x.key_set
    FROM judged_pairs j
    JOIN keyed x USING (state, source, source_id)
    JOIN keyed y ON y.state = j.state AND y.source = 'anchor' AND y.source_id = anchor_id AND y.key_set = x.key_set
    WHERE is_match AND x.block_key = y.block_key AND list_count(x.block_key) = len(x.block_key)
), totals AS (
    SELECT k.key_set, count(cost) AS blocks, coalesce(sum(cost), 0)::BIGINT AS pairs,
        coalesce(max(cost), 0) AS largest_block,
        (SELECT count(*) FROM kept WHERE kept.key_set = k.key_set) AS matches_kept
    FROM key_sets k LEFT JOIN sized USING (key_set) GROUP BY k.key_set
)
SELECT *, 1 - pairs / (SELECT nullif(pairs, 0) FROM totals WHERE key_set = 'state') AS reduction,
    matches_kept / (SELECT nullif(count(*), 0) FROM judged_pairs WHERE is_match) AS match_recall
FROM totals
