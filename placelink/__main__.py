"""Entry point for ``python -m placelink`` and ``spark-submit``."""

from placelink.cli import main

if __name__ == "__main__":
    main()
