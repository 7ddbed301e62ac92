"""Business constants of the payments mart.

These values define what the mart computes; every job takes them as keyword
parameters that default to these values.
"""

# Currency every turnover is converted into.
TARGET_CURRENCY = 420

# Factor applied to the converted turnover before rounding.
TURNOVER_SCALE = 100

# The only status that marks a completed payment (exact, case-sensitive).
COMPLETED_STATUS = "done"

# Case-sensitive substrings of landing file names that route a file to a table.
TRANSACTIONS_MASK = "transactions"
CURRENCIES_MASK = "currencies"

# Declared maximum lengths (in characters) of the text columns of a transaction.
TEXT_LENGTHS = {
    "operation_id": 100,
    "country": 100,
    "status": 10,
    "transaction_type": 100,
}

# Decimal places of the operations-per-sender ratio.
RATIO_SCALE = 3
