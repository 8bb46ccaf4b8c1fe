"""DuckDB SQL stating the results of the current row of each client history."""

LATEST_PERSONAL_INFO = """
SELECT client_id, client_name, client_surname, date_of_birth, place_of_birth, date_added_personal_info
FROM client_personalinfo
QUALIFY row_number() OVER (PARTITION BY client_id
                           ORDER BY date_added_personal_info DESC, ingest_seq DESC) = 1
"""

LATEST_DOCUMENT = """
SELECT client_id, passport_serial, date_issued, place_issued, country_issued,
       date_added_client_identify_document
FROM client_identify_document
QUALIFY row_number() OVER (PARTITION BY client_id
                           ORDER BY date_added_client_identify_document DESC, ingest_seq DESC) = 1
"""

LATEST_ADDRESS = """
SELECT client_id, country, city, street_building, apartment, postal_code, date_added_client_address
FROM client_address
QUALIFY row_number() OVER (PARTITION BY client_id
                           ORDER BY date_added_client_address DESC, ingest_seq DESC) = 1
"""

LATEST_CARD = """
SELECT client_id, card_holder_name, card_number, card_date, date_added_client_card
FROM client_cards
QUALIFY row_number() OVER (PARTITION BY client_id
                           ORDER BY date_added_client_card DESC, ingest_seq DESC) = 1
"""
