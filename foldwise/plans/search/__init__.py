"""Search log jobs: ingestion, click metrics and result page personalisation."""
