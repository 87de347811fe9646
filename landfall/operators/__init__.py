"""DataFrame operators over records, instructions, message envelopes, accounts, ledger entries and person records."""
