"""Cross-partner finance jobs: the consolidated ledger, month-end close, invoices, controls and revenue analysis."""
