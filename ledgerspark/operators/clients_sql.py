"""DuckDB SQL stating the results of client references and purges."""

CLIENT_REFERENCES = """
SELECT client_id, 'loans' AS source_table FROM loans
UNION ALL SELECT client_id, 'deposits' FROM deposits
UNION ALL SELECT client_id, 'transaction_extended' FROM transaction_extended
UNION ALL SELECT client_id, 'client_identify_document' FROM client_identify_document
UNION ALL SELECT client_id, 'client_personalinfo' FROM client_personalinfo
UNION ALL SELECT client_id, 'client_address' FROM client_address
UNION ALL SELECT client_id, 'client_cards' FROM client_cards
"""

REFERENCES_TO_CLIENT = f"""
SELECT source_table, CAST(count(*) AS BIGINT) AS refs
FROM ({CLIENT_REFERENCES}) r WHERE client_id = 7 GROUP BY source_table
"""

CLIENT_FOOTPRINT = """
SELECT c.client_id,
       (SELECT count(*) FROM loans x WHERE x.client_id = c.client_id) AS loans,
       (SELECT count(*) FROM deposits x WHERE x.client_id = c.client_id) AS deposits,
       (SELECT count(*) FROM transaction_extended x WHERE x.client_id = c.client_id) AS transfers,
       (SELECT count(*) FROM client_identify_document x WHERE x.client_id = c.client_id) AS documents,
       (SELECT count(*) FROM client_personalinfo x WHERE x.client_id = c.client_id) AS personal_info,
       (SELECT count(*) FROM client_address x WHERE x.client_id = c.client_id) AS addresses,
       (SELECT count(*) FROM client_cards x WHERE x.client_id = c.client_id) AS cards
FROM bank_clients c
"""

CLIENTS_WITHOUT_TRANSFERS = """
SELECT count(*) AS clients FROM bank_clients
WHERE client_id NOT IN (SELECT client_id FROM transaction_extended)
"""

PURGE_UNREFERENCED_CLIENTS = f"""
SELECT * FROM bank_clients WHERE client_id IN (SELECT client_id FROM ({CLIENT_REFERENCES}) r)
"""

DOCUMENTS_WITH_PASSPORT = "SELECT * FROM client_identify_document WHERE passport_serial IS NOT NULL"

VERIFIED_CLIENTS = """
SELECT c.client_id, c.phone, c.date_created, d.passport_serial, d.date_issued, d.place_issued,
       d.country_issued, d.date_added_client_identify_document, d.ingest_seq
FROM bank_clients c JOIN client_identify_document d ON c.client_id = d.client_id
WHERE d.passport_serial IS NOT NULL
"""

SAMPLE_BY_HOUR = """
WITH w(h, p) AS (VALUES (0, 0.01), (1, 0.02), (2, 0.03), (3, 0.03), (4, 0.04), (5, 0.05), (6, 0.06),
                        (7, 0.07), (8, 0.05), (9, 0.06), (10, 0.07), (11, 0.10), (12, 0.15),
                        (13, 0.17), (14, 0.20), (15, 0.23), (16, 0.25), (17, 0.21), (18, 0.16),
                        (19, 0.12), (20, 0.07), (21, 0.06), (22, 0.02), (23, 0.01))
SELECT c.client_id, c.phone, c.date_created
FROM bank_clients c JOIN w ON hour(c.date_created) = w.h
WHERE CAST(CAST(('0x' || substr(md5('42:' || CAST(c.client_id AS VARCHAR)), 1, 15)) AS BIGINT) AS DOUBLE)
      / 1152921504606846976.0 < CAST(w.p AS DOUBLE)
"""

# Clients the inactive purge would remove although a history table still names them.
PURGE_BLOCKING_CLIENTS = """
SELECT client_id FROM bank_clients
WHERE client_id NOT IN (SELECT client_id FROM transaction_extended UNION SELECT client_id FROM deposits
                        UNION SELECT client_id FROM loans)
  AND client_id IN (SELECT client_id FROM client_identify_document UNION SELECT client_id FROM client_personalinfo
                    UNION SELECT client_id FROM client_address UNION SELECT client_id FROM client_cards)
"""

GROUP_DUPLICATE_CLIENTS = """
WITH RECURSIVE phones AS (
  SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM bank_clients
), vals AS (
  SELECT client_id, 'phone' AS kind,
         CASE WHEN length(digits) = 11 AND digits[1] = '7' THEN digits[2:] ELSE digits END AS value
  FROM phones
  UNION SELECT client_id, 'card', CAST(card_number AS VARCHAR) FROM client_cards SEMI JOIN bank_clients USING (client_id)
  UNION SELECT client_id, 'passport', upper(trim(passport_serial))
  FROM client_identify_document SEMI JOIN bank_clients USING (client_id)
), links AS (
  SELECT DISTINCT a.client_id AS a, b.client_id AS b
  FROM vals a JOIN vals b ON a.kind = b.kind AND a.value = b.value AND a.value != ''
), reach AS (
  SELECT DISTINCT client_id AS a, client_id AS b FROM bank_clients
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT c.client_id, g.group_id, coalesce(g.n, 1) AS clients_in_group
FROM bank_clients c
LEFT JOIN (SELECT a, min(b) AS group_id, count(DISTINCT b) AS n FROM reach GROUP BY a) g ON g.a = c.client_id
"""
