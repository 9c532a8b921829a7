"""Entry point for running a corpus job with ``python -m glyphtide.llm``."""

from glyphtide.llm.cli import main

if __name__ == "__main__":
    main()
