"""CLI entry point for ``python -m fareground``."""

from fareground.cli import main

if __name__ == "__main__":
    main()
