"""DuckDB SQL stating the results of loan and deposit balances, over the raw tables."""

LOAN_BALANCES = """
WITH pay AS (
  SELECT loan_id, sum(amount_loan_payment) AS total
  FROM loan_payment WHERE loan_id IS NOT NULL GROUP BY loan_id
), run AS (
  SELECT loan_id, max(running) AS best
  FROM (SELECT loan_id,
               sum(amount_loan_payment) OVER (PARTITION BY loan_id ORDER BY ingest_seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
        FROM loan_payment WHERE loan_id IS NOT NULL) x
  GROUP BY loan_id
)
SELECT l.loan_id, l.client_id, l.date_loan_created, l.amount_loan, l.duration_days_loan,
       l.year_percentage_loan,
       CAST(l.amount_loan_received + coalesce(p.total, 0) AS BIGINT) AS amount_loan_received,
       (l.is_loan_closed OR coalesce(l.amount_loan_received + r.best >= l.amount_loan, false)) AS is_loan_closed
FROM loans l LEFT JOIN pay p ON l.loan_id = p.loan_id LEFT JOIN run r ON l.loan_id = r.loan_id
"""

DEPOSIT_BALANCES = """
WITH top AS (
  SELECT deposit_id, sum(amount_deposit_replenishment) AS total
  FROM deposit_replenishment WHERE deposit_id IS NOT NULL GROUP BY deposit_id
)
SELECT d.deposit_id, d.client_id, d.date_deposit_created,
       CAST(d.amount_deposit + coalesce(t.total, 0) AS BIGINT) AS amount_deposit,
       d.duration_days_deposit, d.year_percentage_deposit
FROM deposits d LEFT JOIN top t ON d.deposit_id = t.deposit_id
"""

OPEN_LOANS = f"""
SELECT loan_id, client_id, amount_loan, amount_loan_received
FROM ({LOAN_BALANCES}) b WHERE NOT is_loan_closed
"""

CLIENT_DEPOSITS = f"SELECT * FROM ({DEPOSIT_BALANCES}) b WHERE client_id = 7"

LATEST_LOAN = f"""
SELECT client_id, loan_id, date_loan_created, amount_loan, duration_days_loan, year_percentage_loan,
       amount_loan_received, is_loan_closed
FROM ({LOAN_BALANCES}) b
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY date_loan_created DESC, loan_id DESC) = 1
"""

LATEST_DEPOSIT = f"""
SELECT client_id, deposit_id, date_deposit_created, amount_deposit, duration_days_deposit,
       year_percentage_deposit
FROM ({DEPOSIT_BALANCES}) b
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY date_deposit_created DESC, deposit_id DESC) = 1
"""

WHOLE_AMOUNTS = "SELECT ingest_seq, abs(amount_loan_payment) AS amount FROM loan_payment"

STREAM_LOAN_BALANCES = f"SELECT loan_id, amount_loan_received, is_loan_closed FROM ({LOAN_BALANCES}) b"

STREAM_DEPOSIT_BALANCES = f"SELECT deposit_id, amount_deposit FROM ({DEPOSIT_BALANCES}) b"

# Loans open at the start whose payments, in insertion order, reach the principal:
# the first such payment, its date and the days from opening to it.
LOAN_CLOSING_PAYMENTS = """
WITH runs AS (
  SELECT loan_id, ingest_seq, date_loan_replenishment,
         sum(amount_loan_payment) OVER (PARTITION BY loan_id ORDER BY ingest_seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM loan_payment WHERE loan_id IS NOT NULL
)
SELECT l.loan_id, l.client_id, l.date_loan_created, l.amount_loan,
       min(r.ingest_seq) AS closing_seq,
       arg_min(r.date_loan_replenishment, r.ingest_seq) AS closed_at,
       CAST(datediff('day', CAST(l.date_loan_created AS DATE),
                     CAST(arg_min(r.date_loan_replenishment, r.ingest_seq) AS DATE)) AS INTEGER) AS days_to_close
FROM loans l JOIN runs r ON l.loan_id = r.loan_id
WHERE NOT l.is_loan_closed AND l.amount_loan_received + r.running >= l.amount_loan
GROUP BY l.loan_id, l.client_id, l.date_loan_created, l.amount_loan
"""

# Every client with loans open and closed, principal still owed on open loans,
# and deposits held, all after every payment and top-up.
CLIENT_BALANCE_SHEET = f"""
WITH l AS (
  SELECT client_id, count(*) FILTER (WHERE NOT is_loan_closed) AS open_loans,
         count(*) FILTER (WHERE is_loan_closed) AS closed_loans,
         sum(CASE WHEN NOT is_loan_closed THEN amount_loan - amount_loan_received END) AS owed
  FROM ({LOAN_BALANCES}) b GROUP BY client_id
), d AS (
  SELECT client_id, count(*) AS deposits, sum(amount_deposit) AS deposit_amount
  FROM ({DEPOSIT_BALANCES}) b GROUP BY client_id
)
SELECT c.client_id,
       CAST(coalesce(l.open_loans, 0) AS BIGINT) AS open_loans,
       CAST(coalesce(l.closed_loans, 0) AS BIGINT) AS closed_loans,
       CAST(coalesce(l.owed, 0) AS BIGINT) AS outstanding_principal,
       CAST(coalesce(d.deposits, 0) AS BIGINT) AS deposits,
       CAST(coalesce(d.deposit_amount, 0) AS BIGINT) AS deposit_amount
FROM bank_clients c LEFT JOIN l ON c.client_id = l.client_id LEFT JOIN d ON c.client_id = d.client_id
"""
