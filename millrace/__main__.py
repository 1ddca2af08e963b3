"""Entry point for ``python -m millrace``. This file can also be passed to ``spark-submit``."""

from millrace.cli import main

if __name__ == "__main__":
    main()
