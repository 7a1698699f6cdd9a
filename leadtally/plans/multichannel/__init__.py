"""Plans for the multichannel lender, which pays per lead or per loan depending on the carrier and offer sender."""
