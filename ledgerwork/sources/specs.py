"""Declarative specs of the raw extracts as staged.

Each spec fixes, per source extract: the staged column names and Spark types
(columns bind by name, never by position), the key, the text-length limits the
warehouse enforces, how missing text is written, and the rename map for
extracts that arrive with source-system headers.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ExtractSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: str | None
    # "tokens": blank and NA tokens in text columns become NULL.
    # "literal": text is kept as delivered (blanks and NA stay text).
    missing: str = "tokens"
    text_limits: dict[str, int] = field(default_factory=dict)
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


CUSTOMERS = ExtractSpec(
    name="customers",
    columns=(
        ("customer_id", "bigint"), ("customer_code", "string"), ("full_name", "string"),
        ("gender", "string"), ("birth_date", "string"), ("email", "string"),
        ("phone", "string"), ("segment", "string"), ("job_segment", "string"),
        ("city", "string"), ("province", "string"), ("registration_date", "string"),
        ("branch_id", "bigint"), ("is_active", "string"), ("credit_score", "smallint"),
        ("estimated_salary", "decimal(18,2)"),
    ),
    key="customer_id",
    text_limits={
        "customer_code": 20, "full_name": 150, "gender": 5, "birth_date": 20,
        "email": 150, "phone": 20, "segment": 20, "job_segment": 100, "city": 100,
        "province": 100, "registration_date": 20, "is_active": 10,
    },
)

# The same extract with every delivery kept.
CUSTOMER_EXTRACTS = ExtractSpec(
    name="customer_extracts",
    columns=(*CUSTOMERS.columns, ("extract_date", "string"), ("line_no", "bigint")),
    key="customer_id",
)

ACCOUNTS = ExtractSpec(
    name="accounts",
    columns=(
        ("account_id", "bigint"), ("account_no", "string"), ("account_type", "string"),
        ("product_name", "string"), ("currency", "string"), ("open_date", "string"),
        ("close_date", "string"), ("status", "string"), ("interest_rate", "decimal(5,2)"),
        ("customer_id", "bigint"), ("branch_id", "bigint"),
    ),
    key="account_id",
    missing="literal",
    text_limits={
        "account_no": 30, "account_type": 50, "product_name": 100, "currency": 10,
        "open_date": 20, "close_date": 20, "status": 20,
    },
)

BRANCHES = ExtractSpec(
    name="branches",
    columns=(
        ("branch_id", "bigint"), ("branch_code", "string"), ("branch_name", "string"),
        ("city", "string"), ("province", "string"), ("region", "string"),
        ("branch_type", "string"), ("open_date", "string"), ("is_active", "string"),
    ),
    key="branch_id",
    text_limits={
        "branch_code": 20, "branch_name": 150, "city": 100, "province": 100,
        "region": 50, "branch_type": 10, "open_date": 20, "is_active": 10,
    },
)

CHANNELS = ExtractSpec(
    name="channels",
    columns=(
        ("channel_id", "bigint"), ("channel_code", "string"), ("channel_name", "string"),
        ("channel_category", "string"), ("is_digital", "string"), ("description", "string"),
    ),
    key="channel_id",
    text_limits={
        "channel_code": 20, "channel_name": 100, "channel_category": 50, "is_digital": 10,
    },
)

HOLIDAYS = ExtractSpec(
    name="holidays",
    columns=(("holiday_date", "string"), ("holiday_name", "string")),
    key=None,
)

TRANSACTIONS = ExtractSpec(
    name="bank_transactions",
    columns=(
        ("transaction_id", "bigint"), ("transaction_code", "string"), ("account_id", "bigint"),
        ("customer_id", "bigint"), ("branch_id", "bigint"), ("channel_id", "bigint"),
        ("transaction_date", "string"), ("transaction_at", "string"),
        ("transaction_type", "string"), ("amount", "decimal(18,2)"),
        ("balance_before", "decimal(18,2)"), ("balance_after", "decimal(18,2)"),
        ("status", "string"), ("reference_no", "string"),
    ),
    key="transaction_id",
    text_limits={
        "transaction_code": 50, "transaction_date": 20, "transaction_at": 30,
        "transaction_type": 50, "status": 20, "reference_no": 100,
    },
)

FRAUD_LABELS = ExtractSpec(
    name="fraud_labels",
    columns=(
        ("transaction_id", "bigint"), ("transaction_code", "string"), ("is_fraud", "string"),
        ("fraud_type", "string"), ("fraud_score", "string"), ("flagged_at", "string"),
    ),
    key="transaction_id",
    missing="literal",
    text_limits={
        "transaction_code": 50, "is_fraud": 10, "fraud_type": 50, "fraud_score": 20,
        "flagged_at": 30,
    },
)

# The churn extract arrives with its source-system headers.
CHURN = ExtractSpec(
    name="churn_records",
    columns=(
        ("row_number", "bigint"), ("customer_id", "bigint"), ("surname", "string"),
        ("credit_score", "smallint"), ("geography", "string"), ("gender", "string"),
        ("age", "smallint"), ("tenure", "smallint"), ("balance", "decimal(18,2)"),
        ("num_of_products", "smallint"), ("has_cr_card", "smallint"),
        ("is_active_member", "smallint"), ("estimated_salary", "decimal(18,2)"),
        ("exited", "smallint"),
    ),
    key="customer_id",
    text_limits={"surname": 100, "geography": 50, "gender": 10},
    renames={
        "RowNumber": "row_number", "CustomerId": "customer_id", "Surname": "surname",
        "CreditScore": "credit_score", "Geography": "geography", "Gender": "gender",
        "Age": "age", "Tenure": "tenure", "Balance": "balance",
        "NumOfProducts": "num_of_products", "HasCrCard": "has_cr_card",
        "IsActiveMember": "is_active_member", "EstimatedSalary": "estimated_salary",
        "Exited": "exited",
    },
)

# The second transaction feed: every value is text as delivered. Its headers,
# in source order, map to these sixteen names; line_no is the delivery position.
TRX_FEED = ExtractSpec(
    name="trx_feed",
    columns=(
        ("transaction_id", "string"), ("account_id", "string"),
        ("transaction_amount", "string"), ("transaction_date", "string"),
        ("transaction_type", "string"), ("location", "string"), ("device_id", "string"),
        ("ip_address", "string"), ("merchant_id", "string"), ("channel", "string"),
        ("customer_age", "string"), ("customer_occupation", "string"),
        ("transaction_duration", "string"), ("login_attempts", "string"),
        ("account_balance", "string"), ("previous_transaction_date", "string"),
        ("line_no", "bigint"),
    ),
    key="transaction_id",
    text_limits={
        "transaction_id": 20, "account_id": 20, "transaction_type": 50, "location": 100,
        "device_id": 20, "ip_address": 45, "merchant_id": 20, "channel": 50,
        "customer_occupation": 100,
    },
    renames={
        "TransactionID": "transaction_id", "AccountID": "account_id",
        "TransactionAmount": "transaction_amount", "TransactionDate": "transaction_date",
        "TransactionType": "transaction_type", "Location": "location",
        "DeviceID": "device_id", "IP Address": "ip_address", "IPAddress": "ip_address",
        "MerchantID": "merchant_id", "Channel": "channel", "CustomerAge": "customer_age",
        "CustomerOccupation": "customer_occupation",
        "TransactionDuration": "transaction_duration", "LoginAttempts": "login_attempts",
        "AccountBalance": "account_balance",
        "PreviousTransactionDate": "previous_transaction_date",
    },
)

# Live messages of the self-service channels.
TRX_MESSAGES = ExtractSpec(
    name="trx_messages",
    columns=(("transaction_id", "bigint"), ("channel_id", "bigint"), ("transaction_at", "string"), ("received_at", "string")),
    key="transaction_id",
)

ALL = {
    s.name: s
    for s in (CUSTOMERS, ACCOUNTS, BRANCHES, CHANNELS, HOLIDAYS, TRANSACTIONS,
              FRAUD_LABELS, CHURN, TRX_FEED)
}
