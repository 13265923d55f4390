"""Entry point for ``python -m netsift`` and ``spark-submit``."""

from netsift.cli import main

if __name__ == "__main__":
    main()
