"""Command-line interface: ``python -m reviewrank.llm <job> <data_dir> [options]``."""

from reviewrank.cli import main
from reviewrank.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs], settings={jobs.REQUIRE_KEY_SETTING: "true"})
