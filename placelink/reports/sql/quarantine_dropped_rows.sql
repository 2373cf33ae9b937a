SELECT table_name, row_seq, r.state, source_id,
    CASE WHEN coalesce(r.state, '') = '' THEN 'no_state'
        WHEN own.state IS NULL THEN 'unlisted_state'
        ELSE 'no_id'
    END AS reason,
    if(reason = 'unlisted_state', mended.state, NULL) AS suggested_state
FROM raw_rows r
LEFT JOIN list_states own ON own.state = r.state
LEFT JOIN list_states mended ON mended.state = ${upper_stripped text=r.state}
WHERE own.state IS NULL OR source_id IS NULL
