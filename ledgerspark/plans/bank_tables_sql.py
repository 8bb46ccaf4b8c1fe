"""DuckDB SQL over the raw tables: rows that a load of the bank's tables accepts and rejects."""

LOAD_BANK_TABLES = """
WITH clients AS (
    SELECT client_id, client_id IS NULL OR phone IS NULL OR date_created IS NULL OR length(phone) > 20 AS bad
    FROM bank_clients),
known_client AS (SELECT DISTINCT client_id FROM clients WHERE NOT bad),
info AS (
    SELECT client_id IS NULL OR client_name IS NULL OR client_surname IS NULL OR date_added_personal_info IS NULL
        OR ingest_seq IS NULL OR length(client_name) > 30 OR length(client_surname) > 30
        OR coalesce(length(place_of_birth) > 40, false) OR client_id NOT IN (FROM known_client) AS bad
    FROM client_personalinfo),
document AS (
    SELECT client_id IS NULL OR date_added_client_identify_document IS NULL OR ingest_seq IS NULL
        OR coalesce(length(passport_serial) > 20, false) OR coalesce(length(place_issued) > 20, false)
        OR coalesce(length(country_issued) > 20, false) OR client_id NOT IN (FROM known_client) AS bad
    FROM client_identify_document),
address AS (
    SELECT client_id IS NULL OR date_added_client_address IS NULL OR ingest_seq IS NULL
        OR coalesce(length(country) > 30, false) OR coalesce(length(city) > 30, false)
        OR coalesce(length(street_building) > 5, false) OR client_id NOT IN (FROM known_client) AS bad
    FROM client_address),
card AS (
    SELECT client_id IS NULL OR card_holder_name IS NULL OR card_number IS NULL OR card_date IS NULL
        OR date_added_client_card IS NULL OR ingest_seq IS NULL OR length(card_holder_name) > 30
        OR length(card_date) > 5 OR client_id NOT IN (FROM known_client) AS bad
    FROM client_cards),
loan AS (
    SELECT loan_id, loan_id IS NULL OR client_id IS NULL OR date_loan_created IS NULL OR amount_loan IS NULL
        OR duration_days_loan IS NULL OR year_percentage_loan IS NULL OR amount_loan_received IS NULL
        OR is_loan_closed IS NULL OR amount_loan NOT BETWEEN -2147483648 AND 2147483647
        OR amount_loan_received NOT BETWEEN -2147483648 AND 2147483647 OR client_id NOT IN (FROM known_client) AS bad
    FROM loans),
payment AS (
    SELECT amount_loan_payment IS NULL OR date_loan_replenishment IS NULL OR ingest_seq IS NULL
        OR amount_loan_payment NOT BETWEEN -2147483648 AND 2147483647
        OR coalesce(loan_id NOT IN (SELECT loan_id FROM loan WHERE NOT bad), false) AS bad
    FROM loan_payment),
deposit AS (
    SELECT deposit_id, deposit_id IS NULL OR client_id IS NULL OR date_deposit_created IS NULL OR amount_deposit IS NULL
        OR duration_days_deposit IS NULL OR year_percentage_deposit IS NULL
        OR amount_deposit NOT BETWEEN -2147483648 AND 2147483647 OR client_id NOT IN (FROM known_client) AS bad
    FROM deposits),
topup AS (
    SELECT amount_deposit_replenishment IS NULL OR date_deposit_replenishment IS NULL OR ingest_seq IS NULL
        OR amount_deposit_replenishment NOT BETWEEN -2147483648 AND 2147483647
        OR coalesce(deposit_id NOT IN (SELECT deposit_id FROM deposit WHERE NOT bad), false) AS bad
    FROM deposit_replenishment),
transfer AS (
    SELECT transaction_id, transaction_id IS NULL OR client_id IS NULL OR payee_phone IS NULL OR payee_fullname IS NULL
        OR is_received IS NULL OR trans_time_created IS NULL OR trans_amount IS NULL OR trans_amount_rubles IS NULL
        OR commission IS NULL OR currency_from IS NULL OR currency_to IS NULL OR exchange_rate IS NULL
        OR country_from IS NULL OR country_to IS NULL OR coalesce(length(trans_type) > 20, false)
        OR length(payee_phone) > 20 OR length(payee_fullname) > 40 OR length(currency_from) > 5 OR length(currency_to) > 5
        OR length(country_from) > 10 OR length(country_to) > 10
        OR trans_amount NOT BETWEEN -2147483648 AND 2147483647 OR trans_amount_rubles NOT BETWEEN -2147483648 AND 2147483647
        OR commission NOT BETWEEN -2147483648 AND 2147483647 OR client_id NOT IN (FROM known_client) AS bad
    FROM (SELECT DISTINCT ON (transaction_id) * FROM transaction_extended)),
known_transfer AS (SELECT transaction_id FROM transfer WHERE NOT bad),
p2p AS (
    SELECT transaction_id IS NULL OR payee_card_hash IS NULL OR time_received_p2p IS NULL OR ingest_seq IS NULL
        OR length(payee_card_hash) > 30 OR transaction_id NOT IN (FROM known_transfer) AS bad
    FROM p2p_trans),
p2b AS (
    SELECT transaction_id IS NULL OR time_received_p2b IS NULL OR bank IS NULL OR payee_real_fullname IS NULL
        OR payee_real_phone IS NULL OR ingest_seq IS NULL OR length(bank) > 30 OR length(payee_real_fullname) > 30
        OR length(payee_real_phone) > 30 OR transaction_id NOT IN (FROM known_transfer) AS bad
    FROM p2b_trans),
checked AS (
    SELECT 'bank_clients' AS table_name, bad FROM clients
    UNION ALL SELECT 'client_personalinfo', bad FROM info
    UNION ALL SELECT 'client_identify_document', bad FROM document
    UNION ALL SELECT 'client_address', bad FROM address
    UNION ALL SELECT 'client_cards', bad FROM card
    UNION ALL SELECT 'loans', bad FROM loan
    UNION ALL SELECT 'loan_payment', bad FROM payment
    UNION ALL SELECT 'deposits', bad FROM deposit
    UNION ALL SELECT 'deposit_replenishment', bad FROM topup
    UNION ALL SELECT 'transactions', bad FROM transfer
    UNION ALL SELECT 'p2p_trans', bad FROM p2p
    UNION ALL SELECT 'p2b_trans', bad FROM p2b)
SELECT table_name, count(*) FILTER (NOT bad) AS rows_loaded, count(*) FILTER (bad) AS rows_rejected
FROM checked GROUP BY table_name
UNION ALL SELECT name, (SELECT count(*) FROM known_transfer), 0 FROM (VALUES ('trans_amounts'), ('trans_forwarding')) AS t(name)
UNION ALL SELECT 'trans_type', 2, 0
"""
