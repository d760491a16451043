"""Command-line entry point for the corpus jobs: ``python -m foldwise.llm JOB``."""

from foldwise.cli import main
from foldwise.llm.batches import SESSION_SETTINGS
from foldwise.llm.queries import JOBS, TABLES

main(jobs=JOBS, tables=TABLES, session_settings=SESSION_SETTINGS)
