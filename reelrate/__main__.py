"""CLI entry point for ``python -m reelrate`` and ``spark-submit reelrate/__main__.py``."""

from reelrate.commands import main

if __name__ == "__main__":
    main()
