"""Entry point for ``python -m cardfolio`` and ``spark-submit``."""

from cardfolio.cli import main

if __name__ == "__main__":
    main()
