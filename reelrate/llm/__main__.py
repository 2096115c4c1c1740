"""``python -m reelrate.llm``: the command line for the corpus queries."""

from reelrate.commands import collect_commands, main
from reelrate.llm import queries

if __name__ == "__main__":
    main(commands=collect_commands(queries))
