"""DuckDB SQL stating the results of the integrity checks, one branch per rule."""

CHECK_NOT_NULL = """
SELECT * FROM (
SELECT 'bank_clients' AS table_name, 'client_id' AS column_name, count(*) FILTER (WHERE client_id IS NULL) AS nulls FROM bank_clients
UNION ALL
SELECT 'bank_clients' AS table_name, 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS nulls FROM bank_clients
UNION ALL
SELECT 'bank_clients' AS table_name, 'date_created' AS column_name, count(*) FILTER (WHERE date_created IS NULL) AS nulls FROM bank_clients
UNION ALL
SELECT 'client_personalinfo' AS table_name, 'client_id' AS column_name, count(*) FILTER (WHERE client_id IS NULL) AS nulls FROM client_personalinfo
UNION ALL
SELECT 'client_personalinfo' AS table_name, 'client_name' AS column_name, count(*) FILTER (WHERE client_name IS NULL) AS nulls FROM client_personalinfo
UNION ALL
SELECT 'client_personalinfo' AS table_name, 'client_surname' AS column_name, count(*) FILTER (WHERE client_surname IS NULL) AS nulls FROM client_personalinfo
UNION ALL
SELECT 'client_personalinfo' AS table_name, 'date_added_personal_info' AS column_name, count(*) FILTER (WHERE date_added_personal_info IS NULL) AS nulls FROM client_personalinfo
UNION ALL
SELECT 'client_personalinfo' AS table_name, 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM client_personalinfo
UNION ALL
SELECT 'client_identify_document' AS table_name, 'client_id' AS column_name, count(*) FILTER (WHERE client_id IS NULL) AS nulls FROM client_identify_document
UNION ALL
SELECT 'client_identify_document' AS table_name, 'date_added_client_identify_document' AS column_name, count(*) FILTER (WHERE date_added_client_identify_document IS NULL) AS nulls FROM client_identify_document
UNION ALL
SELECT 'client_identify_document' AS table_name, 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM client_identify_document
UNION ALL
SELECT 'client_address' AS table_name, 'client_id' AS column_name, count(*) FILTER (WHERE client_id IS NULL) AS nulls FROM client_address
UNION ALL
SELECT 'client_address' AS table_name, 'date_added_client_address' AS column_name, count(*) FILTER (WHERE date_added_client_address IS NULL) AS nulls FROM client_address
UNION ALL
SELECT 'client_address' AS table_name, 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM client_address
UNION ALL
SELECT 'client_cards' AS table_name, 'client_id' AS column_name, count(*) FILTER (WHERE client_id IS NULL) AS nulls FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'card_holder_name' AS column_name, count(*) FILTER (WHERE card_holder_name IS NULL) AS nulls FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'card_number' AS column_name, count(*) FILTER (WHERE card_number IS NULL) AS nulls FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'card_date' AS column_name, count(*) FILTER (WHERE card_date IS NULL) AS nulls FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'date_added_client_card' AS column_name, count(*) FILTER (WHERE date_added_client_card IS NULL) AS nulls FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM client_cards
UNION ALL
SELECT 'loans' AS table_name, 'loan_id' AS column_name, count(*) FILTER (WHERE loan_id IS NULL) AS nulls FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'client_id' AS column_name, count(*) FILTER (WHERE client_id IS NULL) AS nulls FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'date_loan_created' AS column_name, count(*) FILTER (WHERE date_loan_created IS NULL) AS nulls FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'amount_loan' AS column_name, count(*) FILTER (WHERE amount_loan IS NULL) AS nulls FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'duration_days_loan' AS column_name, count(*) FILTER (WHERE duration_days_loan IS NULL) AS nulls FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'year_percentage_loan' AS column_name, count(*) FILTER (WHERE year_percentage_loan IS NULL) AS nulls FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'amount_loan_received' AS column_name, count(*) FILTER (WHERE amount_loan_received IS NULL) AS nulls FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'is_loan_closed' AS column_name, count(*) FILTER (WHERE is_loan_closed IS NULL) AS nulls FROM loans
UNION ALL
SELECT 'loan_payment' AS table_name, 'amount_loan_payment' AS column_name, count(*) FILTER (WHERE amount_loan_payment IS NULL) AS nulls FROM loan_payment
UNION ALL
SELECT 'loan_payment' AS table_name, 'date_loan_replenishment' AS column_name, count(*) FILTER (WHERE date_loan_replenishment IS NULL) AS nulls FROM loan_payment
UNION ALL
SELECT 'loan_payment' AS table_name, 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM loan_payment
UNION ALL
SELECT 'deposits' AS table_name, 'deposit_id' AS column_name, count(*) FILTER (WHERE deposit_id IS NULL) AS nulls FROM deposits
UNION ALL
SELECT 'deposits' AS table_name, 'client_id' AS column_name, count(*) FILTER (WHERE client_id IS NULL) AS nulls FROM deposits
UNION ALL
SELECT 'deposits' AS table_name, 'date_deposit_created' AS column_name, count(*) FILTER (WHERE date_deposit_created IS NULL) AS nulls FROM deposits
UNION ALL
SELECT 'deposits' AS table_name, 'amount_deposit' AS column_name, count(*) FILTER (WHERE amount_deposit IS NULL) AS nulls FROM deposits
UNION ALL
SELECT 'deposits' AS table_name, 'duration_days_deposit' AS column_name, count(*) FILTER (WHERE duration_days_deposit IS NULL) AS nulls FROM deposits
UNION ALL
SELECT 'deposits' AS table_name, 'year_percentage_deposit' AS column_name, count(*) FILTER (WHERE year_percentage_deposit IS NULL) AS nulls FROM deposits
UNION ALL
SELECT 'deposit_replenishment' AS table_name, 'amount_deposit_replenishment' AS column_name, count(*) FILTER (WHERE amount_deposit_replenishment IS NULL) AS nulls FROM deposit_replenishment
UNION ALL
SELECT 'deposit_replenishment' AS table_name, 'date_deposit_replenishment' AS column_name, count(*) FILTER (WHERE date_deposit_replenishment IS NULL) AS nulls FROM deposit_replenishment
UNION ALL
SELECT 'deposit_replenishment' AS table_name, 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM deposit_replenishment
UNION ALL
SELECT 'transaction_extended' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'client_id' AS column_name, count(*) FILTER (WHERE client_id IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'payee_phone' AS column_name, count(*) FILTER (WHERE payee_phone IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'payee_fullname' AS column_name, count(*) FILTER (WHERE payee_fullname IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'is_received' AS column_name, count(*) FILTER (WHERE is_received IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'trans_time_created' AS column_name, count(*) FILTER (WHERE trans_time_created IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'trans_amount' AS column_name, count(*) FILTER (WHERE trans_amount IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'trans_amount_rubles' AS column_name, count(*) FILTER (WHERE trans_amount_rubles IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'commission' AS column_name, count(*) FILTER (WHERE commission IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'currency_from' AS column_name, count(*) FILTER (WHERE currency_from IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'currency_to' AS column_name, count(*) FILTER (WHERE currency_to IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'exchange_rate' AS column_name, count(*) FILTER (WHERE exchange_rate IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'country_from' AS column_name, count(*) FILTER (WHERE country_from IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'country_to' AS column_name, count(*) FILTER (WHERE country_to IS NULL) AS nulls FROM transaction_extended
UNION ALL
SELECT 'p2p_trans' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS nulls FROM p2p_trans
UNION ALL
SELECT 'p2p_trans' AS table_name, 'payee_card_hash' AS column_name, count(*) FILTER (WHERE payee_card_hash IS NULL) AS nulls FROM p2p_trans
UNION ALL
SELECT 'p2p_trans' AS table_name, 'time_received_p2p' AS column_name, count(*) FILTER (WHERE time_received_p2p IS NULL) AS nulls FROM p2p_trans
UNION ALL
SELECT 'p2p_trans' AS table_name, 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM p2p_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS nulls FROM p2b_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'time_received_p2b' AS column_name, count(*) FILTER (WHERE time_received_p2b IS NULL) AS nulls FROM p2b_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'bank' AS column_name, count(*) FILTER (WHERE bank IS NULL) AS nulls FROM p2b_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'payee_real_fullname' AS column_name, count(*) FILTER (WHERE payee_real_fullname IS NULL) AS nulls FROM p2b_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'payee_real_phone' AS column_name, count(*) FILTER (WHERE payee_real_phone IS NULL) AS nulls FROM p2b_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'ingest_seq' AS column_name, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls FROM p2b_trans
) x WHERE nulls > 0
"""

CHECK_DOMAINS = """
SELECT * FROM (
SELECT 'bank_clients' AS table_name, 'phone' AS column_name, count(*) FILTER (WHERE length(phone) > 20) AS violations FROM bank_clients
UNION ALL
SELECT 'client_personalinfo' AS table_name, 'client_name' AS column_name, count(*) FILTER (WHERE length(client_name) > 30) AS violations FROM client_personalinfo
UNION ALL
SELECT 'client_personalinfo' AS table_name, 'client_surname' AS column_name, count(*) FILTER (WHERE length(client_surname) > 30) AS violations FROM client_personalinfo
UNION ALL
SELECT 'client_personalinfo' AS table_name, 'place_of_birth' AS column_name, count(*) FILTER (WHERE length(place_of_birth) > 40) AS violations FROM client_personalinfo
UNION ALL
SELECT 'client_identify_document' AS table_name, 'passport_serial' AS column_name, count(*) FILTER (WHERE length(passport_serial) > 20) AS violations FROM client_identify_document
UNION ALL
SELECT 'client_identify_document' AS table_name, 'place_issued' AS column_name, count(*) FILTER (WHERE length(place_issued) > 20) AS violations FROM client_identify_document
UNION ALL
SELECT 'client_identify_document' AS table_name, 'country_issued' AS column_name, count(*) FILTER (WHERE length(country_issued) > 20) AS violations FROM client_identify_document
UNION ALL
SELECT 'client_address' AS table_name, 'country' AS column_name, count(*) FILTER (WHERE length(country) > 30) AS violations FROM client_address
UNION ALL
SELECT 'client_address' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE length(city) > 30) AS violations FROM client_address
UNION ALL
SELECT 'client_address' AS table_name, 'street_building' AS column_name, count(*) FILTER (WHERE length(street_building) > 5) AS violations FROM client_address
UNION ALL
SELECT 'client_cards' AS table_name, 'card_holder_name' AS column_name, count(*) FILTER (WHERE length(card_holder_name) > 30) AS violations FROM client_cards
UNION ALL
SELECT 'client_cards' AS table_name, 'card_date' AS column_name, count(*) FILTER (WHERE length(card_date) > 5) AS violations FROM client_cards
UNION ALL
SELECT 'loans' AS table_name, 'amount_loan' AS column_name, count(*) FILTER (WHERE amount_loan NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'amount_loan_received' AS column_name, count(*) FILTER (WHERE amount_loan_received NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM loans
UNION ALL
SELECT 'loan_payment' AS table_name, 'amount_loan_payment' AS column_name, count(*) FILTER (WHERE amount_loan_payment NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM loan_payment
UNION ALL
SELECT 'deposits' AS table_name, 'amount_deposit' AS column_name, count(*) FILTER (WHERE amount_deposit NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM deposits
UNION ALL
SELECT 'deposit_replenishment' AS table_name, 'amount_deposit_replenishment' AS column_name, count(*) FILTER (WHERE amount_deposit_replenishment NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM deposit_replenishment
UNION ALL
SELECT 'transaction_extended' AS table_name, 'trans_type' AS column_name, count(*) FILTER (WHERE length(trans_type) > 20) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'payee_phone' AS column_name, count(*) FILTER (WHERE length(payee_phone) > 20) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'payee_fullname' AS column_name, count(*) FILTER (WHERE length(payee_fullname) > 40) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'trans_amount' AS column_name, count(*) FILTER (WHERE trans_amount NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'trans_amount_rubles' AS column_name, count(*) FILTER (WHERE trans_amount_rubles NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'commission' AS column_name, count(*) FILTER (WHERE commission NOT BETWEEN -2147483648 AND 2147483647) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'currency_from' AS column_name, count(*) FILTER (WHERE length(currency_from) > 5) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'currency_to' AS column_name, count(*) FILTER (WHERE length(currency_to) > 5) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'country_from' AS column_name, count(*) FILTER (WHERE length(country_from) > 10) AS violations FROM transaction_extended
UNION ALL
SELECT 'transaction_extended' AS table_name, 'country_to' AS column_name, count(*) FILTER (WHERE length(country_to) > 10) AS violations FROM transaction_extended
UNION ALL
SELECT 'p2p_trans' AS table_name, 'payee_card_hash' AS column_name, count(*) FILTER (WHERE length(payee_card_hash) > 30) AS violations FROM p2p_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'bank' AS column_name, count(*) FILTER (WHERE length(bank) > 30) AS violations FROM p2b_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'payee_real_fullname' AS column_name, count(*) FILTER (WHERE length(payee_real_fullname) > 30) AS violations FROM p2b_trans
UNION ALL
SELECT 'p2b_trans' AS table_name, 'payee_real_phone' AS column_name, count(*) FILTER (WHERE length(payee_real_phone) > 30) AS violations FROM p2b_trans
) x WHERE violations > 0
"""

CHECK_UNIQUE = """
SELECT 'bank_clients' AS table_name, client_id AS key_value, count(*) AS occurrences FROM bank_clients GROUP BY client_id HAVING count(*) > 1
UNION ALL
SELECT 'loans' AS table_name, loan_id AS key_value, count(*) AS occurrences FROM loans GROUP BY loan_id HAVING count(*) > 1
UNION ALL
SELECT 'deposits' AS table_name, deposit_id AS key_value, count(*) AS occurrences FROM deposits GROUP BY deposit_id HAVING count(*) > 1
UNION ALL
SELECT 'transaction_extended' AS table_name, transaction_id AS key_value, count(*) AS occurrences FROM transaction_extended GROUP BY transaction_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT 'loans' AS child_table, 'client_id' AS child_column, client_id AS missing_value, count(*) AS orphan_rows FROM loans WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'deposits' AS child_table, 'client_id' AS child_column, client_id AS missing_value, count(*) AS orphan_rows FROM deposits WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'transaction_extended' AS child_table, 'client_id' AS child_column, client_id AS missing_value, count(*) AS orphan_rows FROM transaction_extended WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'client_personalinfo' AS child_table, 'client_id' AS child_column, client_id AS missing_value, count(*) AS orphan_rows FROM client_personalinfo WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'client_identify_document' AS child_table, 'client_id' AS child_column, client_id AS missing_value, count(*) AS orphan_rows FROM client_identify_document WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'client_address' AS child_table, 'client_id' AS child_column, client_id AS missing_value, count(*) AS orphan_rows FROM client_address WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'client_cards' AS child_table, 'client_id' AS child_column, client_id AS missing_value, count(*) AS orphan_rows FROM client_cards WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM bank_clients WHERE client_id IS NOT NULL) GROUP BY client_id
UNION ALL
SELECT 'loan_payment' AS child_table, 'loan_id' AS child_column, loan_id AS missing_value, count(*) AS orphan_rows FROM loan_payment WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL) GROUP BY loan_id
UNION ALL
SELECT 'deposit_replenishment' AS child_table, 'deposit_id' AS child_column, deposit_id AS missing_value, count(*) AS orphan_rows FROM deposit_replenishment WHERE deposit_id IS NOT NULL AND deposit_id NOT IN (SELECT deposit_id FROM deposits WHERE deposit_id IS NOT NULL) GROUP BY deposit_id
UNION ALL
SELECT 'p2p_trans' AS child_table, 'transaction_id' AS child_column, transaction_id AS missing_value, count(*) AS orphan_rows FROM p2p_trans WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM transaction_extended WHERE transaction_id IS NOT NULL) GROUP BY transaction_id
UNION ALL
SELECT 'p2b_trans' AS child_table, 'transaction_id' AS child_column, transaction_id AS missing_value, count(*) AS orphan_rows FROM p2b_trans WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM transaction_extended WHERE transaction_id IS NOT NULL) GROUP BY transaction_id
"""
