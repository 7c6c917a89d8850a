"""CLI entry point for the training-data operators: ``python -m tillmart.llm``."""

from tillmart.llm.cli import main

if __name__ == "__main__":
    main()
