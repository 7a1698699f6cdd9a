"""Entry point for ``python -m leadtally`` and for ``spark-submit``."""

from leadtally.cli import main

if __name__ == "__main__":
    main()
