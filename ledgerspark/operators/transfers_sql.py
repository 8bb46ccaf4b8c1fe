"""DuckDB SQL stating the results of the transfer operators, over the raw tables.

Used by the tests to check the DataFrame operators; each constant states what
one operator returns. Fragments are composed so the settlement rule is
written once.
"""

STAGED = "SELECT DISTINCT * FROM transaction_extended"

RECEIPTS = """
SELECT transaction_id, ingest_seq, 'CRD2CSH' AS channel FROM p2p_trans
UNION ALL
SELECT transaction_id, ingest_seq, 'CRD2BANK' AS channel FROM p2b_trans
"""

RECEIPT_SUMMARY = f"""
SELECT transaction_id,
       arg_max(channel, ingest_seq) AS settled_type,
       count(*) FILTER (WHERE channel = 'CRD2CSH') AS p2p_receipts,
       count(*) FILTER (WHERE channel = 'CRD2BANK') AS p2b_receipts
FROM ({RECEIPTS}) r
GROUP BY transaction_id
"""

# Every staged column, with trans_type and is_received replaced by their settled values.
SETTLED_ALL = f"""
SELECT s.transaction_id, s.client_id, rs.settled_type AS trans_type, s.payee_phone, s.payee_fullname,
       (s.is_received OR rs.settled_type IS NOT NULL) AS is_received, s.trans_time_created,
       s.trans_amount, s.trans_amount_rubles, s.commission, s.currency_from, s.currency_to,
       s.exchange_rate, s.country_from, s.country_to
FROM ({STAGED}) s LEFT JOIN ({RECEIPT_SUMMARY}) rs ON s.transaction_id = rs.transaction_id
"""

TYPES = """
SELECT * FROM (VALUES (CAST(1 AS BIGINT), 'CRD2CSH', '2022-12-17'),
                      (CAST(2 AS BIGINT), 'CRD2BANK', '2022-12-17')) v(type_id, type_name, started_from)
"""

SETTLE_TRANSFERS = f"""
SELECT transaction_id, client_id, trans_type, payee_phone, payee_fullname, is_received, trans_time_created
FROM ({SETTLED_ALL}) st
"""

SPLIT_STAGED_TRANSFERS = f"""
SELECT transaction_id, client_id, CAST(NULL AS VARCHAR) AS trans_type, payee_phone, payee_fullname,
       is_received, trans_time_created
FROM ({STAGED}) s
"""

SETTLE_P2P = f"""
SELECT s.transaction_id, (s.is_received OR p.transaction_id IS NOT NULL) AS is_received,
       CASE WHEN p.transaction_id IS NOT NULL THEN 'CRD2CSH' END AS trans_type
FROM ({STAGED}) s LEFT JOIN (SELECT DISTINCT transaction_id FROM p2p_trans) p
  ON s.transaction_id = p.transaction_id
"""

SETTLE_P2B = f"""
SELECT s.transaction_id, (s.is_received OR p.transaction_id IS NOT NULL) AS is_received,
       CASE WHEN p.transaction_id IS NOT NULL THEN 'CRD2BANK' END AS trans_type
FROM ({STAGED}) s LEFT JOIN (SELECT DISTINCT transaction_id FROM p2b_trans) p
  ON s.transaction_id = p.transaction_id
"""

PENDING_TRANSFERS = f"SELECT * FROM ({SETTLE_TRANSFERS}) x WHERE NOT is_received"

TYPED_TRANSFERS = f"""
SELECT st.*, ty.type_id, ty.type_name, ty.started_from
FROM ({SETTLE_TRANSFERS}) st JOIN ({TYPES}) ty ON st.trans_type LIKE ty.type_name
"""

TRANSFER_DETAILS = f"""
SELECT st.transaction_id, st.client_id, st.trans_type, st.is_received, st.trans_time_created,
       p.payee_card_hash, p.time_received_p2p,
       b.time_received_p2b, b.bank, b.payee_real_fullname, b.payee_real_phone,
       st.country_from, st.country_to, st.trans_amount, st.trans_amount_rubles, st.commission,
       st.currency_from, st.currency_to, st.exchange_rate
FROM ({SETTLED_ALL}) st
LEFT JOIN p2p_trans p ON st.transaction_id = p.transaction_id
LEFT JOIN p2b_trans b ON st.transaction_id = b.transaction_id
"""

P2B_CANDIDATES = f"""
SELECT transaction_id FROM ({SETTLE_TRANSFERS}) x WHERE NOT is_received
EXCEPT
SELECT transaction_id FROM p2p_trans
"""

WIDE_ROWS_PER_TRANSFER = f"""
SELECT s.transaction_id,
       coalesce(rs.p2p_receipts, 0) AS p2p_receipts,
       coalesce(rs.p2b_receipts, 0) AS p2b_receipts,
       greatest(coalesce(rs.p2p_receipts, 0), 1) * greatest(coalesce(rs.p2b_receipts, 0), 1) AS wide_rows
FROM (SELECT DISTINCT transaction_id FROM transaction_extended) s
LEFT JOIN ({RECEIPT_SUMMARY}) rs ON s.transaction_id = rs.transaction_id
"""

TRANSFERS_ON_BOTH_CHANNELS = f"""
SELECT rs.transaction_id, rs.p2p_receipts, rs.p2b_receipts, rs.settled_type AS winning_type
FROM ({RECEIPT_SUMMARY}) rs
WHERE rs.p2p_receipts > 0 AND rs.p2b_receipts > 0
  AND rs.transaction_id IN (SELECT transaction_id FROM transaction_extended)
"""

CHANNEL_COUNTS_FROM_RAW = f"""
SELECT coalesce(rs.settled_type, 'Not received') AS status_label,
       CAST(sum(greatest(coalesce(rs.p2p_receipts, 0), 1) * greatest(coalesce(rs.p2b_receipts, 0), 1))
            AS BIGINT) AS rows
FROM (SELECT DISTINCT transaction_id FROM transaction_extended) s
LEFT JOIN ({RECEIPT_SUMMARY}) rs ON s.transaction_id = rs.transaction_id
GROUP BY 1
"""

PRICE_TRANSFERS = f"""
SELECT transaction_id, trans_amount, trans_amount AS trans_amount_rubles,
       CAST(0 AS BIGINT) AS commission, CAST(1 AS FLOAT) AS exchange_rate
FROM ({STAGED}) s
"""

NEWEST_TRANSFERS = f"""
SELECT * FROM ({STAGED}) s ORDER BY transaction_id DESC LIMIT 5
"""

NORMALIZE_TIMES = """
SELECT DISTINCT transaction_id, date_trunc('second', trans_time_created) AS trans_time_created
FROM transaction_extended
"""

READ_STAGED_TRANSFERS = "SELECT * FROM transaction_extended"

ASSIGN_SURROGATE_IDS = """
SELECT transaction_id, trans_time_created,
       row_number() OVER (ORDER BY trans_time_created, transaction_id, client_id, trans_type,
                          payee_phone, payee_fullname, is_received, trans_amount,
                          trans_amount_rubles, commission, currency_from, currency_to,
                          exchange_rate, country_from, country_to) AS new_id
FROM transaction_extended
"""

STREAM_SETTLEMENTS = f"SELECT transaction_id, is_received, trans_type FROM ({SETTLE_TRANSFERS}) st"

RECONCILE_RECEIPTS = """
WITH receipts AS (
  SELECT transaction_id, 'CRD2CSH' AS channel, ingest_seq, time_received_p2p AS received_at FROM p2p_trans
  UNION ALL
  SELECT transaction_id, 'CRD2BANK', ingest_seq, time_received_p2b FROM p2b_trans
), staged AS (
  SELECT transaction_id, any_value(is_received) AS is_received, any_value(trans_time_created) AS created
  FROM transaction_extended GROUP BY transaction_id
)
SELECT 'no_transfer' AS kind, r.* FROM receipts r
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.transaction_id = r.transaction_id)
UNION ALL
SELECT 'repeated', r.* FROM receipts r SEMI JOIN staged USING (transaction_id)
WHERE EXISTS (SELECT 1 FROM receipts o WHERE o.transaction_id = r.transaction_id AND o.ingest_seq < r.ingest_seq)
UNION ALL
SELECT 'before_transfer', r.* FROM receipts r JOIN staged s ON s.transaction_id = r.transaction_id AND r.received_at < s.created
UNION ALL
SELECT 'no_receipt', transaction_id, NULL, NULL, NULL FROM staged s
WHERE is_received AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.transaction_id = s.transaction_id)
"""
