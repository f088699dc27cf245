"""Entry point for ``python -m trendlens`` and ``spark-submit trendlens/__main__.py``."""

from trendlens.cli import main

if __name__ == "__main__":
    main()
