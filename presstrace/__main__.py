"""Entry point for ``spark-submit`` and ``python -m presstrace``."""

from presstrace.cli import main

if __name__ == "__main__":
    main()
