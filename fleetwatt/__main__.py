"""Entry point for ``python -m fleetwatt`` and for ``spark-submit``."""

from fleetwatt.cli import main

if __name__ == "__main__":
    main()
