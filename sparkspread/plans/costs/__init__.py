"""Cost jobs for the accounting ledger and the nuclear waste closing reports."""
