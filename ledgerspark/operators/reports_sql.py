"""DuckDB SQL stating the results of the table-level reports."""

ROW_COUNTS = """
SELECT 'bank_clients' AS table_name, count(*) AS rows FROM bank_clients
UNION ALL SELECT 'client_personalinfo', count(*) FROM client_personalinfo
UNION ALL SELECT 'client_identify_document', count(*) FROM client_identify_document
UNION ALL SELECT 'client_address', count(*) FROM client_address
UNION ALL SELECT 'client_cards', count(*) FROM client_cards
UNION ALL SELECT 'loans', count(*) FROM loans
UNION ALL SELECT 'loan_payment', count(*) FROM loan_payment
UNION ALL SELECT 'deposits', count(*) FROM deposits
UNION ALL SELECT 'deposit_replenishment', count(*) FROM deposit_replenishment
UNION ALL SELECT 'transaction_extended', count(*) FROM transaction_extended
UNION ALL SELECT 'p2p_trans', count(*) FROM p2p_trans
UNION ALL SELECT 'p2b_trans', count(*) FROM p2b_trans
"""

CREATED_TABLE_COUNTS = ROW_COUNTS + "UNION ALL SELECT 'analytic_runs', CAST(0 AS BIGINT)\n"

SCALED_CLIENT_COUNT = "SELECT CAST(count(*) * 0.01 AS DECIMAL(23, 2)) AS value FROM bank_clients"

TRANSFER_CORRIDORS = """
WITH s AS (SELECT DISTINCT * FROM transaction_extended),
r AS (SELECT transaction_id FROM p2p_trans UNION SELECT transaction_id FROM p2b_trans)
SELECT CAST(s.trans_time_created AS DATE) AS day, s.country_from, s.country_to, s.currency_from,
       s.currency_to, count(*) AS transfers, CAST(sum(s.trans_amount) AS BIGINT) AS amount,
       count(*) FILTER (WHERE s.is_received OR r.transaction_id IS NOT NULL) AS received
FROM s LEFT JOIN r ON s.transaction_id = r.transaction_id
GROUP BY 1, 2, 3, 4, 5
"""

CLIENT_ACTIVITY_BY_MONTH = """
WITH tx AS (SELECT DISTINCT * FROM transaction_extended),
acts AS (
  SELECT client_id, date_trunc('month', trans_time_created) AS month, 1 AS t, 0 AS p, 0 AS d FROM tx
  UNION ALL
  SELECT l.client_id, date_trunc('month', p.date_loan_replenishment), 0, 1, 0
  FROM loan_payment p JOIN loans l ON p.loan_id = l.loan_id
  UNION ALL
  SELECT d.client_id, date_trunc('month', r.date_deposit_replenishment), 0, 0, 1
  FROM deposit_replenishment r JOIN deposits d ON r.deposit_id = d.deposit_id
)
SELECT client_id, CAST(month AS DATE) AS month, CAST(sum(t) AS BIGINT) AS transfers,
       CAST(sum(p) AS BIGINT) AS loan_payments, CAST(sum(d) AS BIGINT) AS deposit_topups
FROM acts GROUP BY 1, 2
"""

# Per payee phone over distinct transfers: paying clients, transfers, amount, time span.
PAYEE_FAN_IN = """
WITH s AS (SELECT DISTINCT * FROM transaction_extended)
SELECT payee_phone, count(DISTINCT client_id) AS paying_clients, count(*) AS transfers,
       CAST(sum(trans_amount_rubles) AS BIGINT) AS amount_rubles,
       min(trans_time_created) AS first_transfer, max(trans_time_created) AS last_transfer
FROM s GROUP BY payee_phone
"""

LARGE_TRANSFERS_BY_COUNTRY = """
SELECT country_to, count(DISTINCT transaction_id) AS transfers
FROM transaction_extended WHERE trans_amount_rubles >= 1000 GROUP BY country_to
"""
