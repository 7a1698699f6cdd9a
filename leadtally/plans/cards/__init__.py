"""Billing for the card lender, which pays for issued cards and rescued applications, and carriers paid per activation."""
