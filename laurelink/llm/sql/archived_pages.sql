WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS digest_bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(list_transform(
        range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(digest_bits, 5 * place + 1, 5))::INT + 1]
    ), '') AS payload_digest,
    if(page_id = response_id, 'response', 'revisit') AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
