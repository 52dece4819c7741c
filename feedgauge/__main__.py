"""Entry point for ``python -m feedgauge`` and for spark-submit."""

from feedgauge.cli import main

if __name__ == "__main__":
    main()
