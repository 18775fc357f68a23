SELECT page_id, payload_bytes, payload_digest,
       if(original IS NULL OR original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), NULL) AS original
      FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                   sha256(coalesce(html, '')) AS payload_digest
            FROM pages))
