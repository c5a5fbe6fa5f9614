"""Run a job: ``python -m stockloom JOB DATA_DIR``."""

from stockloom.cli import main

if __name__ == "__main__":
    main()
