WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), ordered AS (
    SELECT *, first_value(page_id) OVER copies AS first_id,
        row_number() OVER copies > 1 AND strlen(payload) >= 100 AS revisits
    FROM payloads
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST, url NULLS FIRST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, first_id, NULL) AS refers_to,
    replace(coalesce(nullif(url, ''), 'about:blank'), ' ', '%20') AS url
FROM ordered
