-- One merged and cleansed record per listed state, feed and id, with or without the repairs.
WITH filled AS (
    SELECT * REPLACE (
        if(source = 'hotels' AND NOT $repaired, coalesce(latitude, '0'), latitude) AS latitude,
        if(source = 'hotels' AND NOT $repaired, coalesce(longitude, '0'), longitude) AS longitude
    )
    FROM raw_rows
    WHERE source_id IS NOT NULL AND state IN (SELECT state FROM list_states)
), merged AS (
    SELECT state, source, source_id,
        arg_min(COLUMNS('^(name|address|address_2|city|zip|phone|latitude|longitude|category)\z'), arrival)
    FROM filled
    GROUP BY state, source, source_id
), prepared AS (
    SELECT * REPLACE (
            if(source = 'care', regexp_replace(name, '\([^()]*\)', '', 'g'), name) AS name,
            if(source = 'reviews', concat_ws(' ', address, address_2), address) AS address,
            CASE source
                WHEN 'hotels' THEN 'Hotel'
                WHEN 'chains' THEN if(contains(category, ' '), category[strpos(category, ' ') + 1:], NULL)
                ELSE category
            END AS category
        ),
        regexp_replace(CASE source
            WHEN 'anchor' THEN replace(phone, '-', '')
            WHEN 'chains' THEN regexp_replace(phone, '[ -/:-@\[\]-`{-~]', '', 'g')
            WHEN 'care' THEN replace(phone, '.', '')
            ELSE phone
        END, '^\+1', '')[:10] AS dialled,
        ${stripped text=zip} AS bare_zip,
        ${stripped text=latitude} AS lat_text,
        if(source = 'care', trim(longitude, '()'), longitude) AS unwrapped,
        ${stripped text=unwrapped} AS lon_text
    FROM merged
), cleansed AS (
    SELECT *, ${tidied text=address} AS clean_address, ${degrees text=lon_text} AS lon_number FROM prepared
)
SELECT state, source, source_id,
    ${stripped text=state} AS state_code,
    ${tidied text=name} AS name,
    clean_address AS address,
    regexp_replace(clean_address, '^[0-9]*[\pZ\t-\r\x85]*', '') AS street,
    regexp_extract(clean_address, '^[^\pZ\t-\r\x85]*') AS house_number,
    replace(${upper_stripped text=city}, ' ', '') AS city,
    CASE WHEN NOT $repaired THEN zip[:5]
        WHEN regexp_full_match(bare_zip, '[0-9]{3,4}') THEN lpad(bare_zip, 5, '0')
        ELSE bare_zip[:5]
    END AS zip,
    if(source IN ('chains', 'hotels') AND NOT $repaired, category, ${tidied text=category}) AS category,
    CASE WHEN $repaired THEN nullif(${ten_digits text=phone}::BIGINT, 0)
        WHEN regexp_full_match(dialled, '[0-9]+') THEN dialled::BIGINT
        ELSE 0
    END AS phone,
    ${degrees text=lat_text} AS lat,
    if($repaired AND source = 'care' AND starts_with(longitude, '('), -abs(lon_number), lon_number) AS lon
FROM cleansed
