"""Declared schemas of the bank's tables and the rules attached to them.

Every raw table is one flat, lower-case Spark schema. Keys, money and row
counts are 64-bit; times are timestamps without zone. The text limits, the
required columns and the money columns restate the bank's table declarations
so that the integrity checks and the posting steps share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
F32 = T.FloatType()
TS = T.TimestampNTZType()
D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bank_clients": _schema(("client_id", L), ("phone", S), ("date_created", TS)),
    "client_personalinfo": _schema(
        ("client_id", L), ("client_name", S), ("client_surname", S), ("date_of_birth", D),
        ("place_of_birth", S), ("date_added_personal_info", TS), ("ingest_seq", L),
    ),
    "client_identify_document": _schema(
        ("client_id", L), ("passport_serial", S), ("date_issued", TS), ("place_issued", S),
        ("country_issued", S), ("date_added_client_identify_document", TS), ("ingest_seq", L),
    ),
    "client_address": _schema(
        ("client_id", L), ("country", S), ("city", S), ("street_building", S), ("apartment", I),
        ("postal_code", I), ("date_added_client_address", TS), ("ingest_seq", L),
    ),
    "client_cards": _schema(
        ("client_id", L), ("card_holder_name", S), ("card_number", L), ("card_date", S),
        ("date_added_client_card", TS), ("ingest_seq", L),
    ),
    "loans": _schema(
        ("loan_id", L), ("client_id", L), ("date_loan_created", TS), ("amount_loan", L),
        ("duration_days_loan", I), ("year_percentage_loan", F32), ("amount_loan_received", L),
        ("is_loan_closed", B),
    ),
    "loan_payment": _schema(
        ("loan_id", L), ("amount_loan_payment", L), ("date_loan_replenishment", TS), ("ingest_seq", L),
    ),
    "deposits": _schema(
        ("deposit_id", L), ("client_id", L), ("date_deposit_created", TS), ("amount_deposit", L),
        ("duration_days_deposit", I), ("year_percentage_deposit", F32),
    ),
    "deposit_replenishment": _schema(
        ("deposit_id", L), ("amount_deposit_replenishment", L), ("date_deposit_replenishment", TS),
        ("ingest_seq", L),
    ),
    "transaction_extended": _schema(
        ("transaction_id", L), ("client_id", L), ("trans_type", S), ("payee_phone", S),
        ("payee_fullname", S), ("is_received", B), ("trans_time_created", TS), ("trans_amount", L),
        ("trans_amount_rubles", L), ("commission", L), ("currency_from", S), ("currency_to", S),
        ("exchange_rate", F32), ("country_from", S), ("country_to", S),
    ),
    "p2p_trans": _schema(
        ("transaction_id", L), ("payee_card_hash", S), ("time_received_p2p", TS), ("ingest_seq", L),
    ),
    "p2b_trans": _schema(
        ("transaction_id", L), ("time_received_p2b", TS), ("bank", S), ("payee_real_fullname", S),
        ("payee_real_phone", S), ("ingest_seq", L),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Derived tables written by the posting and settlement steps.
TRANSFER_COLUMNS = (
    "transaction_id", "client_id", "trans_type", "payee_phone", "payee_fullname",
    "is_received", "trans_time_created",
)
AMOUNT_COLUMNS = (
    "transaction_id", "trans_amount", "trans_amount_rubles", "commission",
    "currency_from", "currency_to", "exchange_rate",
)
ROUTE_COLUMNS = ("transaction_id", "country_from", "country_to")

# Columns that may be NULL; every other column of a raw table is required.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "client_personalinfo": frozenset({"date_of_birth", "place_of_birth"}),
    "client_identify_document": frozenset(
        {"passport_serial", "date_issued", "place_issued", "country_issued"}),
    "client_address": frozenset(
        {"country", "city", "street_building", "apartment", "postal_code"}),
    "transaction_extended": frozenset({"trans_type"}),
    "loan_payment": frozenset({"loan_id"}),
    "deposit_replenishment": frozenset({"deposit_id"}),
}


def required_columns(table: str) -> list[str]:
    optional = OPTIONAL_COLUMNS.get(table, frozenset())
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]


# Declared text limits, in characters, per column name (trailing spaces count).
TEXT_LIMITS: dict[str, int] = {
    "phone": 20, "payee_phone": 20,
    "client_name": 30, "client_surname": 30, "card_holder_name": 30, "country": 30,
    "place_of_birth": 40,
    "passport_serial": 20, "place_issued": 20, "country_issued": 20,
    "city": 30, "street_building": 5, "card_date": 5, "trans_type": 20,
    "payee_fullname": 40, "currency_from": 5, "currency_to": 5,
    "country_from": 10, "country_to": 10,
    "payee_card_hash": 30, "bank": 30, "payee_real_fullname": 30, "payee_real_phone": 30,
}

# Money is declared as a signed 32-bit integer by the bank.
MONEY_COLUMNS: frozenset[str] = frozenset({
    "amount_loan", "amount_loan_received", "amount_loan_payment",
    "amount_deposit", "amount_deposit_replenishment",
    "trans_amount", "trans_amount_rubles", "commission",
})
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1

# Primary keys declared on the raw tables.
PRIMARY_KEYS: dict[str, str] = {
    "bank_clients": "client_id",
    "loans": "loan_id",
    "deposits": "deposit_id",
    "transaction_extended": "transaction_id",
}

# (child table, child column, parent table, parent column). A NULL child value passes.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("loans", "client_id", "bank_clients", "client_id"),
    ("deposits", "client_id", "bank_clients", "client_id"),
    ("transaction_extended", "client_id", "bank_clients", "client_id"),
    ("client_personalinfo", "client_id", "bank_clients", "client_id"),
    ("client_identify_document", "client_id", "bank_clients", "client_id"),
    ("client_address", "client_id", "bank_clients", "client_id"),
    ("client_cards", "client_id", "bank_clients", "client_id"),
    ("loan_payment", "loan_id", "loans", "loan_id"),
    ("deposit_replenishment", "deposit_id", "deposits", "deposit_id"),
    ("p2p_trans", "transaction_id", "transaction_extended", "transaction_id"),
    ("p2b_trans", "transaction_id", "transaction_extended", "transaction_id"),
)

# The seven tables that name a client, in the order the purge reports use.
CLIENT_REFERENCING_TABLES: tuple[str, ...] = (
    "loans", "deposits", "transaction_extended", "client_identify_document",
    "client_personalinfo", "client_address", "client_cards",
)

# Transfer-type lookup: id, name (matched exactly against a transfer's type), start date.
TRANS_TYPES: tuple[tuple[int, str, str], ...] = (
    (1, "CRD2CSH", "2022-12-17"),
    (2, "CRD2BANK", "2022-12-17"),
)
P2P_TYPE = "CRD2CSH"
P2B_TYPE = "CRD2BANK"

# User-interface actions a client log row may name.
ACTIONS: tuple[tuple[int, str], ...] = (
    (1, "home_button_pressed"),
    (2, "back_button_pressed"),
    (3, "card_addition_button_pressed"),
    (4, "send_transaction_button_pressed"),
)

# History tables: (table, date-added column, attribute columns in output order).
HISTORIES: dict[str, tuple[str, tuple[str, ...]]] = {
    "client_cards": ("date_added_client_card",
                     ("card_holder_name", "card_number", "card_date")),
    "client_personalinfo": ("date_added_personal_info",
                            ("client_name", "client_surname", "date_of_birth", "place_of_birth")),
    "client_identify_document": ("date_added_client_identify_document",
                                 ("passport_serial", "date_issued", "place_issued", "country_issued")),
    "client_address": ("date_added_client_address",
                       ("country", "city", "street_building", "apartment", "postal_code")),
}

LOAN_COLUMNS = (
    "loan_id", "date_loan_created", "amount_loan", "duration_days_loan",
    "year_percentage_loan", "amount_loan_received", "is_loan_closed",
)
DEPOSIT_COLUMNS = (
    "deposit_id", "date_deposit_created", "amount_deposit", "duration_days_deposit",
    "year_percentage_deposit",
)

# Client columns of the analytic row, in order, after client_id.
PROFILE_COLUMNS: tuple[str, ...] = (
    "phone", "date_created",
    "card_holder_name", "card_number", "card_date", "date_added_client_card",
    "client_name", "client_surname", "date_of_birth", "place_of_birth", "date_added_personal_info",
    "passport_serial", "date_issued", "place_issued", "country_issued",
    "date_added_client_identify_document",
    "country", "city", "street_building", "apartment", "postal_code", "date_added_client_address",
    *DEPOSIT_COLUMNS,
    *LOAN_COLUMNS,
)

# The 58 columns of one analytic row, in order.
ANALYTIC_COLUMNS: tuple[str, ...] = (
    "client_id", "transaction_id", "trans_type", "payee_phone", "payee_fullname",
    "is_received", "trans_time_created",
    "type_id", "type_name", "started_from",
    "payee_card_hash", "time_received_p2p",
    "time_received_p2b", "bank", "payee_real_fullname", "payee_real_phone",
    "country_from", "country_to",
    "trans_amount", "trans_amount_rubles", "commission", "currency_from", "currency_to",
    "exchange_rate",
    *PROFILE_COLUMNS,
)

# Load ledger: one row per load that wrote data.
LEDGER_SCHEMA = _schema(
    ("last_unloaded_trans_id", L), ("date_unloading_run", TS), ("cnt_transactions_pushed", L),
)
