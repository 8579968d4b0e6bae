"""Raw extract rows built in tests, with every column of the extract.

All names, codes and amounts here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from ledgerwork.sources import specs

_TX_DEFAULTS = {
    "transaction_code": "TRX-T", "account_id": 1, "customer_id": None, "branch_id": 1,
    "channel_id": 1, "transaction_date": "2024-01-01", "transaction_at": "2024-01-01 10:00:00",
    "transaction_type": "DEBIT", "amount": Decimal("10.00"), "balance_before": Decimal("100.00"),
    "balance_after": Decimal("90.00"), "status": "SUCCESS", "reference_no": "REF-T",
}


def _ddl(spec: specs.ExtractSpec) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in spec.columns)


def transactions(spark, rows: list[dict]):
    full = [tuple(r.get(c, _TX_DEFAULTS.get(c)) for c in specs.TRANSACTIONS.names) for r in rows]
    return spark.createDataFrame(full, _ddl(specs.TRANSACTIONS))


def accounts(spark, rows: list[dict]):
    base = {"account_no": "000", "account_type": "TABUNGAN", "product_name": "P", "currency": "IDR",
            "open_date": "2020-01-01", "close_date": "", "status": "ACTIVE",
            "interest_rate": Decimal("1.00"), "branch_id": 1}
    full = [tuple(r.get(c, base.get(c)) for c in specs.ACCOUNTS.names) for r in rows]
    return spark.createDataFrame(full, _ddl(specs.ACCOUNTS))


def customers(spark, rows: list[dict]):
    base = {"customer_code": "C", "full_name": "Test Person", "birth_date": "1990-01-01",
            "segment": "RETAIL", "registration_date": "2020-01-01", "branch_id": 1,
            "is_active": "True", "credit_score": 700, "estimated_salary": Decimal("1000000.00")}
    full = [tuple(r.get(c, base.get(c)) for c in specs.CUSTOMERS.names) for r in rows]
    return spark.createDataFrame(full, _ddl(specs.CUSTOMERS))


def branches(spark, rows: list[dict]):
    base = {"branch_code": "B", "city": "X", "province": "Y", "branch_type": "KCU",
            "open_date": "2010-01-01", "is_active": "True"}
    full = [tuple(r.get(c, base.get(c)) for c in specs.BRANCHES.names) for r in rows]
    return spark.createDataFrame(full, _ddl(specs.BRANCHES))


def channels(spark, rows: list[dict]):
    base = {"channel_code": "c", "channel_category": "PHYSICAL", "is_digital": "False",
            "description": ""}
    full = [tuple(r.get(c, base.get(c)) for c in specs.CHANNELS.names) for r in rows]
    return spark.createDataFrame(full, _ddl(specs.CHANNELS))


def holidays(spark, dates: list[str]):
    return spark.createDataFrame([(d, "Made-up holiday") for d in dates], _ddl(specs.HOLIDAYS))
