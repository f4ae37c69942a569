"""Entry point for ``python -m omicweave`` and the application file for ``spark-submit``."""

from omicweave.cli import main

if __name__ == "__main__":
    main()
