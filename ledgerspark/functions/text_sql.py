"""DuckDB SQL stating the results of the free-text shaping rules."""

CLEAN_TEXT_FIELDS = """
SELECT 'client_personalinfo' AS source_table, ingest_seq, 'place_of_birth' AS column_name,
       substr(replace(place_of_birth, '''', ''), 1, 39) AS value FROM client_personalinfo
UNION ALL
SELECT 'client_cards', ingest_seq, 'card_holder_name', upper(card_holder_name) FROM client_cards
UNION ALL
SELECT 'client_identify_document', ingest_seq, 'place_issued',
       substr(replace(place_issued, '''', ''), 1, 19) FROM client_identify_document
UNION ALL
SELECT 'client_identify_document', ingest_seq, 'country_issued',
       substr(replace(country_issued, '''', ''), 1, 19) FROM client_identify_document
UNION ALL
SELECT 'client_identify_document', ingest_seq, 'passport_serial', upper(passport_serial)
FROM client_identify_document
UNION ALL
SELECT 'p2b_trans', ingest_seq, 'bank', substr(bank, 1, 29) FROM p2b_trans
UNION ALL
SELECT 'p2b_trans', ingest_seq, 'payee_real_fullname', substr(payee_real_fullname, 1, 30) FROM p2b_trans
"""
