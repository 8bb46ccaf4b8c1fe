"""DuckDB SQL stating the results of statements, loan vintages and profile periods, over the raw tables."""

ACCOUNT_STATEMENTS = """
WITH lines AS (
  SELECT 'loan' AS product, loan_id AS product_id, client_id, NULL::BIGINT AS ingest_seq,
         date_loan_created AS moved_at, amount_loan_received AS amount, is_loan_closed AS closed, amount_loan AS principal
  FROM loans
  UNION ALL
  SELECT 'loan', loan_id, l.client_id, p.ingest_seq, p.date_loan_replenishment, p.amount_loan_payment,
         l.is_loan_closed, l.amount_loan
  FROM loan_payment p JOIN loans l USING (loan_id)
  UNION ALL
  SELECT 'deposit', deposit_id, client_id, NULL, date_deposit_created, amount_deposit, NULL, NULL FROM deposits
  UNION ALL
  SELECT 'deposit', deposit_id, d.client_id, r.ingest_seq, r.date_deposit_replenishment,
         r.amount_deposit_replenishment, NULL, NULL
  FROM deposit_replenishment r JOIN deposits d USING (deposit_id)
), summed AS (
  SELECT *, row_number() OVER w - 1 AS line_no, sum(amount) OVER w AS balance
  FROM lines
  WINDOW w AS (PARTITION BY product, product_id ORDER BY ingest_seq NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT product, product_id, line_no, client_id, ingest_seq, moved_at, amount, CAST(balance AS BIGINT) AS balance,
       closed OR coalesce(max(CASE WHEN line_no > 0 THEN balance END) OVER (
         PARTITION BY product, product_id ORDER BY line_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) >= principal, CASE WHEN product = 'loan' THEN false END)
FROM summed
"""

LOAN_VINTAGES = """
WITH opened AS (
  SELECT *, CAST(date_trunc('month', date_loan_created) AS DATE) AS cohort FROM loans
), paid AS (
  SELECT o.cohort, p.amount_loan_payment AS paid, date_trunc('month', p.date_loan_replenishment) AS paid_in,
         greatest(date_diff('month', o.cohort, p.date_loan_replenishment), 0) AS age
  FROM loan_payment p JOIN opened o USING (loan_id)
), cohorts AS (
  SELECT cohort, count(*) AS loans, sum(amount_loan) AS lent, sum(amount_loan_received) AS opening
  FROM opened GROUP BY cohort
), ages AS (
  SELECT *, unnest(range(0, 1 + greatest(date_diff('month', cohort, (SELECT max(paid_in) FROM paid)), 0))) AS age_months
  FROM cohorts
), received AS (
  SELECT cohort, age_months, loans, lent, opening + coalesce(
    (SELECT sum(paid) FROM paid p WHERE p.cohort IS NOT DISTINCT FROM a.cohort AND p.age <= a.age_months), 0) AS received
  FROM ages a
)
SELECT cohort, age_months, loans, lent, received, received::DOUBLE / nullif(lent, 0) AS repaid_share FROM received
"""

CLIENT_PROFILE_HISTORY = """
WITH times AS (
  SELECT client_id, date_added_personal_info AS valid_from FROM client_personalinfo
  UNION SELECT client_id, date_added_client_identify_document FROM client_identify_document
  UNION SELECT client_id, date_added_client_address FROM client_address
  UNION SELECT client_id, date_added_client_card FROM client_cards
)
SELECT t.client_id, t.valid_from, lead(t.valid_from) OVER (PARTITION BY t.client_id ORDER BY t.valid_from) AS valid_to,
       i.client_name, i.client_surname, i.date_of_birth, i.place_of_birth,
       d.passport_serial, d.date_issued, d.place_issued, d.country_issued,
       a.country, a.city, a.street_building, a.apartment, a.postal_code,
       c.card_holder_name, c.card_number, c.card_date
FROM times t
LEFT JOIN LATERAL (SELECT * FROM client_personalinfo h WHERE h.client_id = t.client_id
  AND h.date_added_personal_info <= t.valid_from ORDER BY h.date_added_personal_info DESC, h.ingest_seq DESC LIMIT 1) i ON true
LEFT JOIN LATERAL (SELECT * FROM client_identify_document h WHERE h.client_id = t.client_id
  AND h.date_added_client_identify_document <= t.valid_from
  ORDER BY h.date_added_client_identify_document DESC, h.ingest_seq DESC LIMIT 1) d ON true
LEFT JOIN LATERAL (SELECT * FROM client_address h WHERE h.client_id = t.client_id
  AND h.date_added_client_address <= t.valid_from ORDER BY h.date_added_client_address DESC, h.ingest_seq DESC LIMIT 1) a ON true
LEFT JOIN LATERAL (SELECT * FROM client_cards h WHERE h.client_id = t.client_id
  AND h.date_added_client_card <= t.valid_from ORDER BY h.date_added_client_card DESC, h.ingest_seq DESC LIMIT 1) c ON true
WHERE t.client_id IS NOT NULL AND t.valid_from IS NOT NULL
"""

DEPOSIT_INTEREST = """
WITH days AS (
  SELECT deposit_id, client_id, amount_deposit, CAST(year_percentage_deposit AS DOUBLE) AS rate,
         CAST(unnest(generate_series(CAST(date_deposit_created AS DATE), least(
           CAST(date_deposit_created AS DATE) + duration_days_deposit - 1, DATE '2024-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM deposits
), balances AS (
  SELECT d.deposit_id, d.client_id, d.rate, d.day, d.amount_deposit + coalesce(sum(r.amount_deposit_replenishment), 0) AS balance
  FROM days d LEFT JOIN deposit_replenishment r
    ON r.deposit_id = d.deposit_id AND CAST(r.date_deposit_replenishment AS DATE) <= d.day
  GROUP BY d.deposit_id, d.client_id, d.rate, d.day, d.amount_deposit
)
SELECT deposit_id, CAST(date_trunc('month', day) AS DATE), client_id, count(*), CAST(sum(balance) AS BIGINT),
       CAST(sum(balance) AS BIGINT) * rate / 365
FROM balances GROUP BY deposit_id, date_trunc('month', day), client_id, rate
"""
