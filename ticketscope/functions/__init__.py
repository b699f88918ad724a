"""Column expressions: durations, service-level flags, exact rounding, label tidying."""
