"""Entry point for ``python -m reviewrank`` and for ``spark-submit``."""

from reviewrank.cli import main

if __name__ == "__main__":
    main()
