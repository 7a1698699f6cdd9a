"""Plans for the tiered lender, which reports loans and cards without lead ids and pays fixed fees by band and amount."""
