"""Run a job from the command line: ``python -m foldwise JOB --input FOLDER --output FOLDER``."""

from foldwise.cli import main

if __name__ == "__main__":
    main()
