"""CLI entry point for ``python -m raincheck`` and ``spark-submit``."""

from raincheck.cli import main

if __name__ == "__main__":
    main()
