SELECT term_id, normalized, kind, kind <> 'unsupported' AND is_hex AS valid, number AS block_number,
       unhex(if(kind IN ('transaction', 'address') AND is_hex, normalized, NULL)) AS key_bytes
FROM terms
