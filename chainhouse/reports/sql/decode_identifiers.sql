SELECT term_id, unhex(if(regexp_full_match(normalized, '([0-9a-f]{2})*'), normalized, NULL)) AS key_bytes
FROM terms
