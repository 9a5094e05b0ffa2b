"""Building blocks shared by the reports: ledger, filters, flows and rankings."""
