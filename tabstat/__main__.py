"""Entry point for ``python -m tabstat`` and application file for ``spark-submit``."""

from tabstat.cli import main

if __name__ == "__main__":
    main()
