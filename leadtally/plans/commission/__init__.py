"""Billing for the commission lender, which pays a percentage of each loan based on the lead's score band."""
