"""Entry point for ``python -m polycaption`` and for ``spark-submit``."""

from polycaption.cli import main

if __name__ == "__main__":
    main()
