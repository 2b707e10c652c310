"""Column expressions: rounding, calendar, segments, risk bands."""
