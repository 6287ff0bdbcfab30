"""Daily snapshots of the voucher and expense master tables, which hold only current state."""
