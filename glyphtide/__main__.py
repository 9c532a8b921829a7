"""CLI entry point for ``python -m glyphtide`` and ``spark-submit glyphtide/__main__.py``."""

from glyphtide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
