"""Entry point for ``python -m starspan`` and ``spark-submit``."""

from starspan.cli import main

if __name__ == "__main__":
    main()
