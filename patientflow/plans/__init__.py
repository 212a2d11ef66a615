"""Care plans: their lifecycle, renewals, coverage and revenue."""
