"""The ledger chain wired end to end, ready-made reports and scheduled jobs."""
