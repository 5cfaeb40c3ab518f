"""Entry point for ``python -m dimkeeper`` and ``spark-submit``."""

from dimkeeper.command_line import main

if __name__ == "__main__":
    main()
