"""Entry point for ``python -m pulseframe`` and for ``spark-submit``."""

from pulseframe.cli import main

if __name__ == "__main__":
    main()
