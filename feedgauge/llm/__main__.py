"""Entry point for the corpus CLI: ``python -m feedgauge.llm``."""

from feedgauge.llm.cli import main

if __name__ == "__main__":
    main()
