"""CLI entry point (``python -m funnelboard.llm``) that exposes each corpus query as a command."""

from funnelboard.catalog import get_module_queries
from funnelboard.cli import main
from funnelboard.llm import queries

if __name__ == "__main__":
    main(queries=get_module_queries(queries))
