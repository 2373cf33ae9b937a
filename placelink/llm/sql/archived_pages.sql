-- What the archives must hold for each page, from the pages alone.
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        list_transform(
            range(32),
            lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                (('0x' || substr(sha1(payload), i // 8 * 10 + 1, 10))::BIGINT >> (35 - i % 8 * 5) & 31) + 1
            ]
        ),
        ''
    ) AS payload_digest,
    CASE WHEN page_id = latest THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(latest, page_id) AS refers_to,
    url
FROM payloads
