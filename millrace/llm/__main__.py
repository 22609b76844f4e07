"""Millrace CLI entry point that also registers the training-data queries as commands."""

import importlib

from millrace.cli import main

if __name__ == "__main__":
    importlib.import_module("millrace.llm.queries")
    main()
