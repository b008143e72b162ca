"""DataFrame -> DataFrame operators: cleaning, scoring, roll-ups, reports, monitoring."""
