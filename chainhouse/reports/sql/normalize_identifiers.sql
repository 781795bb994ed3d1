SELECT term_id, term, normalized FROM terms
