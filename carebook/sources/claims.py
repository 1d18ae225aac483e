"""The billing export as delivered (dates and amounts as text) and its typed form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carebook.functions.dates import parse_strict_date
from carebook.functions.numbers import parse_plain_decimal

# Text columns of the export that hold dates.
CLAIM_DATE_COLUMNS = (
    "date_of_service", "primary_first_filed_date", "date_of_batch", "last_payment_date", "date_paid_in_full",
)
# Text columns of the export that hold numbers.
CLAIM_NUMBER_COLUMNS = ("charge", "units", "insurance_expected", "primary_insurance_allowed")
# Numeric columns of the typed claims (text numbers first, then the exported doubles).
CLAIM_DOUBLE_COLUMNS = (
    "charge", "units", "insurance_expected", "primary_insurance_allowed", "total_payments_amount",
    "due_from_patient", "due_from_insurance", "first_payment_amount", "second_payment_amount",
    "third_payment_amount", "last_payment_amount",
)


def claims_typed(claims: DataFrame) -> DataFrame:
    """Coerce the export's text dates and numbers; anything unparseable is null.

    One narrow projection: column order and names are kept, other columns
    pass through untouched.
    """
    cols = []
    for c in claims.columns:
        if c in CLAIM_DATE_COLUMNS:
            cols.append(parse_strict_date(c).alias(c))
        elif c in CLAIM_NUMBER_COLUMNS:
            cols.append(parse_plain_decimal(c).alias(c))
        else:
            cols.append(F.col(c))
    return claims.select(*cols)
