"""Transaction schemas and model input columns."""

from typing import NamedTuple


class Field(NamedTuple):
    """A field's table column name, wire name (CSV header or JSON key) and SQL type."""

    column: str
    wire_name: str
    sql_type: str


# The ten fields of a transaction message, in wire order. "oldbalanceOrg" is not a typo.
FIELDS = (
    Field("step", "step", "int"),
    Field("txn_type", "type", "string"),
    Field("amount", "amount", "double"),
    Field("name_orig", "nameOrig", "string"),
    Field("old_balance_orig", "oldbalanceOrg", "double"),
    Field("new_balance_orig", "newbalanceOrig", "double"),
    Field("name_dest", "nameDest", "string"),
    Field("old_balance_dest", "oldbalanceDest", "double"),
    Field("new_balance_dest", "newbalanceDest", "double"),
    Field("is_flagged_fraud", "isFlaggedFraud", "int"),
)
FIELD_COLUMNS = tuple(field.column for field in FIELDS)

# Labelled CSV export schema. isFraud: 1 is fraud, 0 is legitimate, anything else is unlabelled.
LABELLED_FIELDS = (*FIELDS, Field("is_fraud", "isFraud", "int"))

# The fields of a scored message, in wire order.
RESULT_FIELDS = (
    Field("txn_type", "type", "string"),
    Field("amount", "amount", "double"),
    Field("fraud_prediction", "fraud_prediction", "double"),
    Field("fraud_probability", "fraud_probability", "double"),
)
SCORE_COLUMNS = ("fraud_prediction", "fraud_probability")

# Model inputs in vector order. Saved models expect new_balance_dest before old_balance_dest.
MONEY_INPUTS = (
    "amount",
    "old_balance_orig",
    "new_balance_orig",
    "new_balance_dest",
    "old_balance_dest",
)
NUMERIC_INPUTS = ("step", *MONEY_INPUTS, "hour_of_day")
CATEGORY_INPUTS = ("txn_type", "from_to")
MODEL_INPUTS = (*NUMERIC_INPUTS, *CATEGORY_INPUTS)
