"""Table readers, CSV and JSON scans, and the scoring-request validator."""
