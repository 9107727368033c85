"""CLI entry point for ``python -m funnelboard`` and ``spark-submit``."""

from funnelboard.cli import main

if __name__ == "__main__":
    main()
