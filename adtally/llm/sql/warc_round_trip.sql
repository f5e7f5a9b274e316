WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
       payload_bytes,
       array_to_string([
           substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                  1 + ((('0x' || substr(hex, 1 + 5 * (n // 4), 5))::INT >> (15 - 5 * (n % 4))) & 31),
                  1)
           FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id IS NOT DISTINCT FROM original, 'response', 'revisit') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM hashed
