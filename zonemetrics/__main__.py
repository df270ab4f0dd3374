"""Entry point for ``python -m zonemetrics`` and ``spark-submit``."""

from zonemetrics.cli import main

if __name__ == "__main__":
    main()
