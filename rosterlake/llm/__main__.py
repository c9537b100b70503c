"""Entry point for ``python -m rosterlake.llm`` and for ``spark-submit``."""

from rosterlake.cli import main
from rosterlake.llm.commands import build_parser

if __name__ == "__main__":
    main(parser=build_parser())
