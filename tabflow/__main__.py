"""Entry point for ``python -m tabflow`` and ``spark-submit``."""

from tabflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
