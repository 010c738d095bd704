"""Entry point for ``python -m cohortlens`` and ``spark-submit``."""

from cohortlens.cli import main

if __name__ == "__main__":
    main()
