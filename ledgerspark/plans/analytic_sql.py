"""DuckDB SQL stating the results of the client profile and the analytic rows.

The analytic rows of mark -1 are stated once, and the channel reports, the
batch statistics and the load results are stated over them.
"""

from ledgerspark.operators.accounts_sql import LATEST_DEPOSIT, LATEST_LOAN
from ledgerspark.operators.latest_sql import (
    LATEST_ADDRESS, LATEST_CARD, LATEST_DOCUMENT, LATEST_PERSONAL_INFO,
)
from ledgerspark.operators.transfers_sql import SETTLED_ALL, TYPES

CLIENT_PROFILE = f"""
SELECT c.client_id, c.phone, c.date_created,
       ca.card_holder_name, ca.card_number, ca.card_date, ca.date_added_client_card,
       pi.client_name, pi.client_surname, pi.date_of_birth, pi.place_of_birth, pi.date_added_personal_info,
       d.passport_serial, d.date_issued, d.place_issued, d.country_issued,
       d.date_added_client_identify_document,
       a.country, a.city, a.street_building, a.apartment, a.postal_code, a.date_added_client_address,
       dep.deposit_id, dep.date_deposit_created, dep.amount_deposit, dep.duration_days_deposit,
       dep.year_percentage_deposit,
       lo.loan_id, lo.date_loan_created, lo.amount_loan, lo.duration_days_loan, lo.year_percentage_loan,
       lo.amount_loan_received, lo.is_loan_closed
FROM bank_clients c
LEFT JOIN ({LATEST_CARD}) ca ON c.client_id = ca.client_id
LEFT JOIN ({LATEST_PERSONAL_INFO}) pi ON c.client_id = pi.client_id
LEFT JOIN ({LATEST_DOCUMENT}) d ON c.client_id = d.client_id
LEFT JOIN ({LATEST_ADDRESS}) a ON c.client_id = a.client_id
LEFT JOIN ({LATEST_DEPOSIT}) dep ON c.client_id = dep.client_id
LEFT JOIN ({LATEST_LOAN}) lo ON c.client_id = lo.client_id
"""

PROFILE_SELECT = """
       pr.phone, pr.date_created,
       pr.card_holder_name, pr.card_number, pr.card_date, pr.date_added_client_card,
       pr.client_name, pr.client_surname, pr.date_of_birth, pr.place_of_birth, pr.date_added_personal_info,
       pr.passport_serial, pr.date_issued, pr.place_issued, pr.country_issued,
       pr.date_added_client_identify_document,
       pr.country, pr.city, pr.street_building, pr.apartment, pr.postal_code, pr.date_added_client_address,
       pr.deposit_id, pr.date_deposit_created, pr.amount_deposit, pr.duration_days_deposit,
       pr.year_percentage_deposit,
       pr.loan_id, pr.date_loan_created, pr.amount_loan, pr.duration_days_loan, pr.year_percentage_loan,
       pr.amount_loan_received, pr.is_loan_closed
"""

ANALYTIC_TABLE = f"""
SELECT st.client_id, st.transaction_id, st.trans_type, st.payee_phone, st.payee_fullname,
       st.is_received, st.trans_time_created,
       ty.type_id, ty.type_name, ty.started_from,
       p.payee_card_hash, p.time_received_p2p,
       b.time_received_p2b, b.bank, b.payee_real_fullname, b.payee_real_phone,
       st.country_from, st.country_to,
       st.trans_amount, st.trans_amount_rubles, st.commission, st.currency_from, st.currency_to,
       st.exchange_rate,
{PROFILE_SELECT}
FROM ({SETTLED_ALL}) st
LEFT JOIN ({TYPES}) ty ON st.trans_type LIKE ty.type_name
LEFT JOIN p2p_trans p ON st.transaction_id = p.transaction_id
LEFT JOIN p2b_trans b ON st.transaction_id = b.transaction_id
LEFT JOIN ({CLIENT_PROFILE}) pr ON st.client_id = pr.client_id
WHERE st.transaction_id > -1
"""

RECEIVED_COUNT = f"""
SELECT CAST(count(*) FILTER (WHERE is_received) AS BIGINT) AS received_rows FROM ({ANALYTIC_TABLE}) w
"""

COUNT_BY_TYPE = f"""
SELECT type_name, CAST(count(trans_type) AS BIGINT) AS typed_rows FROM ({ANALYTIC_TABLE}) w GROUP BY type_name
"""

COUNT_BY_STATUS = f"""
SELECT coalesce(type_name, 'Not received') AS status_label, CAST(count(*) AS BIGINT) AS rows
FROM ({ANALYTIC_TABLE}) w GROUP BY 1
"""

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', date_created) AS hour, CAST(count(*) AS BIGINT) AS rows
FROM ({ANALYTIC_TABLE}) w GROUP BY 1
"""

BATCH_STATS = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, max(transaction_id) AS last_id FROM ({ANALYTIC_TABLE}) w
"""

ANALYTIC_FULL_LOAD = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_written, max(transaction_id) AS last_id FROM ({ANALYTIC_TABLE}) w
"""

ANALYTIC_INCREMENTAL_LOAD = f"""
SELECT CAST(-1 AS BIGINT) AS from_id, CAST(count(*) AS BIGINT) AS rows_written,
       max(transaction_id) AS last_id
FROM ({ANALYTIC_TABLE}) w
"""

# With no ledger yet, the next load must take everything.
ANALYTIC_LOAD_STATUS = """
SELECT CASE WHEN max(transaction_id) IS NULL THEN 'transactions_data_empty'
            ELSE 'unload_all_transactions' END AS status,
       max(transaction_id) AS source_last_id, CAST(NULL AS BIGINT) AS loaded_last_id
FROM transaction_extended
"""

HIGH_WATER_MARKS = """
SELECT CAST(NULL AS BIGINT) AS loaded_last_id, max(transaction_id) AS source_last_id
FROM transaction_extended
"""

REPLAY_INCREMENTAL_LOADS = ANALYTIC_TABLE

STREAM_CLIENT_PROFILE = f"""
SELECT client_id, phone, date_created, client_name, client_surname, date_of_birth, place_of_birth,
       passport_serial, date_issued, place_issued, country_issued, country, city, street_building,
       apartment, postal_code, card_holder_name, card_number, card_date
FROM ({CLIENT_PROFILE}) p
"""
