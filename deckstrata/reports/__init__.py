"""Report metrics. Labels are grouped by exact match, and nulls form their own group."""
