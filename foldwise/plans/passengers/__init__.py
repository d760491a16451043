"""Passenger survival prediction jobs: ingestion, features, sampling and classification."""
