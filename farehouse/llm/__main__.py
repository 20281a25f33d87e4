"""Entry point for running the corpus CLI with ``python -m farehouse.llm`` or ``spark-submit``."""

from farehouse.llm.cli import main

if __name__ == "__main__":
    main()
