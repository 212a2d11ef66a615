"""Run with ``python -m patientflow``, or pass this file to ``spark-submit``."""

from patientflow.cli import main

if __name__ == "__main__":
    main()
