"""Entry point for ``python -m poiscape`` and ``spark-submit``."""

from poiscape.cli import main

if __name__ == "__main__":
    main()
