"""Business rules of the bank, as column expressions.

In every banding rule the first matching band wins and a NULL input falls to
the last label, so a customer without a credit score is 'Exceptional' and an
account without a rate has 'High Interest'. The labels are output data and
are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that take money out of the account.
OUTGOING_TYPES = ("DEBIT", "TRANSFER_OUT", "TARIK_TUNAI", "PEMBAYARAN")

# Every transaction type of the fact, in reporting order.
TRANSACTION_TYPES = (
    "DEBIT", "KREDIT", "TRANSFER_OUT", "TRANSFER_IN", "PEMBAYARAN", "TARIK_TUNAI",
    "SETOR_TUNAI",
)

# A transaction of at least this amount is high-value.
HIGH_VALUE_THRESHOLD = 5_000_000

# Branch type codes and their names.
BRANCH_TYPE_NAMES = (
    ("KCU", "Kantor Cabang Utama"),
    ("KCP", "Kantor Cabang Pembantu"),
    ("KK", "Kantor Kas"),
)
OTHER_BRANCH_TYPE = "Lainnya"


def _bands(value: Column, bands: list[tuple[float, str]], otherwise: str) -> Column:
    """value < upper bound of the first matching band gives its label."""
    expr = None
    for bound, label in bands:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def credit_score_segment(score: Column) -> Column:
    return _bands(score, [(580, "Poor"), (670, "Fair"), (740, "Good"), (800, "Very Good")],
                  "Exceptional")


def salary_segment(salary: Column) -> Column:
    return _bands(salary, [(5_000_000, "Low"), (15_000_000, "Lower Middle"),
                           (30_000_000, "Middle"), (50_000_000, "Upper Middle")], "High")


def age_group(age: Column) -> Column:
    return (F.when(age < 30, "Young")
            .when(age.between(30, 45), "Middle")
            .when(age.between(46, 60), "Senior")
            .otherwise("Elder"))


def balance_segment(balance: Column) -> Column:
    return (F.when(balance == 0, "Zero")
            .when(balance < 50_000, "Low")
            .when(balance < 100_000, "Medium")
            .when(balance < 150_000, "High")
            .otherwise("Very High"))


def interest_segment(rate: Column) -> Column:
    return (F.when(rate == 0, "No Interest")
            .when(rate < 2, "Low Interest")
            .when(rate < 4, "Medium Interest")
            .otherwise("High Interest"))


def branch_type_name(code: Column) -> Column:
    up = F.upper(code)
    expr = None
    for c, name in BRANCH_TYPE_NAMES:
        expr = F.when(up == c, name) if expr is None else expr.when(up == c, name)
    return expr.otherwise(OTHER_BRANCH_TYPE)


def channel_classification(is_digital: Column, category: Column) -> Column:
    """is_digital is the parsed flag; category is the upper-cased channel category."""
    return (F.when(is_digital, "Digital Service")
            .when(category == "PHYSICAL", "Conventional Physical")
            .otherwise("Hybrid / Other"))


def fraud_risk_level(score: Column) -> Column:
    """On the score already rounded to four places."""
    return (F.when(score >= F.lit(0.8).cast("decimal(5,4)"), "CRITICAL")
            .when(score >= F.lit(0.5).cast("decimal(5,4)"), "HIGH RISK")
            .when(score >= F.lit(0.25).cast("decimal(5,4)"), "MEDIUM RISK")
            .otherwise("LOW RISK"))


def is_high_value(amount: Column) -> Column:
    return F.coalesce(amount >= F.lit(HIGH_VALUE_THRESHOLD), F.lit(False))


def is_balance_consistent(before: Column, amount: Column, after: Column) -> Column:
    """before - amount or before + amount equals after exactly, whatever the type."""
    return F.coalesce((before - amount == after) | (before + amount == after), F.lit(False))


def is_outgoing(transaction_type: Column) -> Column:
    return F.coalesce(transaction_type.isin(*OUTGOING_TYPES), F.lit(False))


def signed_amount(transaction_type: Column, amount: Column) -> Column:
    """Negative for outgoing types, positive otherwise."""
    return F.when(is_outgoing(transaction_type), -amount).otherwise(amount)


def post_balance(before: Column, amount: Column, transaction_type: Column) -> Column:
    """Balance after a transaction: subtract outgoing amounts, add the rest."""
    return F.when(is_outgoing(transaction_type), before - amount).otherwise(before + amount)
