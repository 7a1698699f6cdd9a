"""Lender codes used in the lead log, and the billing schedule."""

COMMISSION_LENDER = "alder"
CHANNEL_LENDER = "birch"
TIERED_LENDER = "cedar"
CARD_LENDER = "elm"

LOAN_LENDERS = (COMMISSION_LENDER, CHANNEL_LENDER, TIERED_LENDER)

# Days to subtract from each settlement's scheduled run date to determine its billing month.
RUN_DAY_OFFSETS = {
    "commission": 25,
    "activation": 25,
    "cohort": 25,
    "tiered": 40,
    "multichannel": 45,
    "issued": 45,
    "dropoff": 45,
}
